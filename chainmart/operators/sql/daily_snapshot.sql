SELECT s.pull_date, s.ticker, s.spot, n.max_pain_strike,
       CASE WHEN s.spot <> 0 AND n.max_pain_strike IS NOT NULL
            THEN round(abs(s.spot - n.max_pain_strike) / s.spot * 100 * 100) / 100 END AS max_pain_convergence_pct,
       g.net_gex, g.top_gex_strike, p.pc_ratio, t.top_oi_strike_1, t.top_oi_strike_2, t.top_oi_strike_3
FROM (SELECT f.pull_date, f.ticker, max(f.spot) AS spot
      FROM contract_facts f
      WHERE f.pull_ts_utc = (SELECT max(g.pull_ts_utc) FROM contract_facts g
                             WHERE g.pull_date = f.pull_date AND g.ticker = f.ticker)
      GROUP BY f.pull_date, f.ticker) s
LEFT JOIN max_pain_nearest n ON n.pull_date = s.pull_date AND n.ticker = s.ticker
LEFT JOIN daily_net_gex g ON g.pull_date = s.pull_date AND g.ticker = s.ticker
LEFT JOIN put_call_ratio p ON p.pull_date = s.pull_date AND p.ticker = s.ticker
LEFT JOIN top_oi_strikes t ON t.pull_date = s.pull_date AND t.ticker = s.ticker
