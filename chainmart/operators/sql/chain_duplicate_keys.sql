SELECT pull_date, option_symbol, CAST(count(*) AS BIGINT) AS row_count, CAST(count(DISTINCT pull_ts_utc) AS BIGINT) AS distinct_loads
FROM chain_quotes WHERE option_symbol IS NOT NULL
GROUP BY pull_date, option_symbol HAVING count(*) > 1
