WITH loads AS (
  SELECT 'chain_quotes' AS table_name, ticker, max(pull_ts_utc) AS latest_load FROM chain_quotes GROUP BY ticker
  UNION ALL
  SELECT 'bar_history', ticker, max(pull_ts_utc) FROM bar_history GROUP BY ticker),
clock AS (SELECT greatest((SELECT max(pull_ts_utc) FROM chain_quotes), (SELECT max(pull_ts_utc) FROM bar_history)) AS as_of)
SELECT table_name, ticker, latest_load, age_hours,
       CASE WHEN age_hours > 48 THEN 'error' WHEN age_hours > 26 THEN 'warn' ELSE 'pass' END AS status
FROM (SELECT l.*, CAST(epoch_us(clock.as_of) - epoch_us(l.latest_load) AS DOUBLE) / 3600000000 AS age_hours FROM loads l, clock)
