-- Trailing means by a date-range self-join; the previous row by a
-- correlated maximum.
SELECT d.pull_date, d.ticker, d.spot, d.net_gex, d.max_pain_strike, d.pc_ratio,
       w.net_gex_avg_5d, w.spot_avg_5d, w.pc_ratio_avg_5d,
       d.net_gex - p.net_gex AS net_gex_delta_1d, d.spot - p.spot AS spot_delta_1d,
       CASE WHEN d.net_gex > 0 AND d.net_gex > w.net_gex_avg_5d THEN 'POSITIVE_EXPANDING'
            WHEN d.net_gex > 0 THEN 'POSITIVE_STABLE'
            WHEN d.net_gex < 0 AND d.net_gex < w.net_gex_avg_5d THEN 'NEGATIVE_EXPANDING'
            WHEN d.net_gex < 0 THEN 'NEGATIVE_STABLE' ELSE 'NEUTRAL' END AS gex_regime,
       CASE WHEN d.spot <> 0 THEN abs(d.spot - d.max_pain_strike) / d.spot * 100 END AS max_pain_distance_pct,
       w.trailing_days
FROM daily_snapshot d
JOIN (SELECT a.pull_date, a.ticker, avg(b.net_gex) AS net_gex_avg_5d, avg(b.spot) AS spot_avg_5d,
             avg(b.pc_ratio) AS pc_ratio_avg_5d, CAST(count(*) AS BIGINT) AS trailing_days
      FROM daily_snapshot a JOIN daily_snapshot b
        ON b.ticker = a.ticker AND b.pull_date BETWEEN a.pull_date - 5 AND a.pull_date
      GROUP BY a.pull_date, a.ticker) w ON w.pull_date = d.pull_date AND w.ticker = d.ticker
LEFT JOIN daily_snapshot p ON p.ticker = d.ticker
  AND p.pull_date = (SELECT max(x.pull_date) FROM daily_snapshot x WHERE x.ticker = d.ticker AND x.pull_date < d.pull_date)
