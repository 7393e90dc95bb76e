SELECT 'not_null' AS "check", 'holidays' AS table_name, CAST(holiday_date AS VARCHAR) AS row_ref, CAST(NULL AS VARCHAR) AS detail
FROM holidays WHERE holiday_date IS NULL
UNION ALL
SELECT 'not_null', 'market_events', CAST(event_id AS VARCHAR), CAST(NULL AS VARCHAR)
FROM market_events WHERE event_date IS NULL
UNION ALL
SELECT 'unique', 'holidays', CAST(holiday_date AS VARCHAR), CAST(count(*) AS VARCHAR)
FROM holidays WHERE holiday_date IS NOT NULL GROUP BY holiday_date HAVING count(*) > 1
UNION ALL
SELECT 'accepted_values', 'market_events', CAST(event_id AS VARCHAR), event_type
FROM market_events
WHERE event_type IS NOT NULL AND event_type NOT IN ('FOMC', 'NFP', 'CPI', 'EARNINGS', 'GEOPOLITICAL', 'BROKER')
