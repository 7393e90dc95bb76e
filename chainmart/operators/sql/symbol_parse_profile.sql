SELECT ticker, CAST(length(option_symbol) AS INTEGER) AS symbol_length, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) FILTER (WHERE expiry IS NULL) AS BIGINT) AS null_expiry_count
FROM _chain_decoded GROUP BY ticker, length(option_symbol)
UNION ALL
SELECT ticker, CAST(NULL AS INTEGER), CAST(count(*) AS BIGINT), CAST(count(*) FILTER (WHERE expiry IS NULL) AS BIGINT)
FROM _chain_decoded GROUP BY ticker
