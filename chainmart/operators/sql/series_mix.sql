SELECT ticker, series_type, CAST(count(*) AS BIGINT) AS row_count
FROM contract_facts GROUP BY ticker, series_type
