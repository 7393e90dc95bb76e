WITH ours AS (
  SELECT pull_date, ticker, 'max_pain' AS metric, max_pain_strike AS our_value FROM daily_snapshot WHERE max_pain_strike IS NOT NULL
  UNION ALL
  SELECT pull_date, ticker, 'pc_ratio', pc_ratio FROM daily_snapshot WHERE pc_ratio IS NOT NULL
  UNION ALL
  SELECT trade_date, ticker, 'close', close FROM bar_facts WHERE close IS NOT NULL),
pairs AS (
  SELECT o.*, e.value AS external_value, abs(o.our_value - e.value) AS d,
         CASE WHEN r.mode = 'relative' THEN abs(o.our_value - e.value) > r.tolerance * abs(e.value)
              ELSE abs(o.our_value - e.value) > r.tolerance END AS miss, r.severity
  FROM ours o
  JOIN external_metrics e ON e.pull_date = o.pull_date AND e.ticker = o.ticker AND e.metric = o.metric AND e.value IS NOT NULL
  LEFT JOIN recon_rules r ON r.metric = o.metric)
SELECT o.pull_date, o.ticker, o.metric, o.our_value, f.external_value, f.d AS abs_difference,
       CASE WHEN f.external_value IS NULL THEN 'unavailable'
            WHEN (SELECT bool_or(miss) FROM pairs p WHERE p.pull_date = o.pull_date AND p.ticker = o.ticker AND p.metric = o.metric)
              THEN (SELECT max(severity) FROM recon_rules r WHERE r.metric = o.metric)
            ELSE 'pass' END AS status
FROM ours o
LEFT JOIN (SELECT * FROM pairs
           QUALIFY row_number() OVER (PARTITION BY pull_date, ticker, metric ORDER BY d DESC, external_value DESC) = 1) f
  ON f.pull_date = o.pull_date AND f.ticker = o.ticker AND f.metric = o.metric
