SELECT t.ticker, t.pull_date, t.gex_regime, t.max_pain_distance_pct,
       CASE WHEN t.gex_regime LIKE '%POSITIVE%' THEN 'stabilizing'
            WHEN t.gex_regime LIKE '%NEGATIVE%' THEN 'amplifying' ELSE 'neutral' END AS dealer_stance,
       CASE WHEN t.max_pain_distance_pct < 3 THEN 'converging'
            WHEN t.max_pain_distance_pct >= 3 THEN 'diverging' END AS max_pain_view,
       EXISTS (SELECT 1 FROM position_mtm m WHERE m.ticker = t.ticker AND m.pull_date = t.pull_date
                                          AND m.warrant_mark > 0) AS has_mark
FROM gex_trend t
WHERE t.pull_date = (SELECT max(pull_date) FROM gex_trend u WHERE u.ticker = t.ticker)
