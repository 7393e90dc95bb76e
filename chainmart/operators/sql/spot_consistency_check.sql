SELECT pull_date, ticker, CAST(count(DISTINCT spot) AS BIGINT) AS spot_count, min(spot) AS min_spot, max(spot) AS max_spot
FROM contract_facts GROUP BY pull_date, ticker HAVING count(DISTINCT spot) > 1
