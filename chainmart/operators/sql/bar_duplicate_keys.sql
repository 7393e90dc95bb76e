SELECT trade_date, ticker, CAST(count(*) AS BIGINT) AS row_count, CAST(count(DISTINCT close) AS BIGINT) AS distinct_closes
FROM bar_history GROUP BY trade_date, ticker HAVING count(*) > 1
