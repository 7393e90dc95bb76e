SELECT pull_date, ticker, CAST(count(*) AS BIGINT) AS row_count
FROM chain_quotes GROUP BY pull_date, ticker HAVING count(*) < 500 OR count(*) > 3000
