SELECT 'contract_facts.pull_date' AS source, pull_date AS missing_date, CAST(count(*) AS BIGINT) AS row_count
FROM contract_facts WHERE pull_date NOT IN (SELECT date_key FROM trading_calendar) GROUP BY pull_date
UNION ALL
SELECT 'contract_facts.expiry', expiry, CAST(count(*) AS BIGINT)
FROM contract_facts WHERE expiry IS NOT NULL AND expiry NOT IN (SELECT date_key FROM trading_calendar) GROUP BY expiry
UNION ALL
SELECT 'bar_facts.trade_date', trade_date, CAST(count(*) AS BIGINT)
FROM bar_facts WHERE trade_date NOT IN (SELECT date_key FROM trading_calendar) GROUP BY trade_date
