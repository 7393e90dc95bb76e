SELECT s.pull_date, p.position_id, p.ticker, s.spot, p.warrant_strike, p.warrant_qty, p.warrant_expiry,
       CAST(p.warrant_expiry - s.pull_date AS INTEGER) AS dte,
       greatest(0, s.spot - p.warrant_strike) * p.warrant_qty AS intrinsic_total,
       round((s.spot - p.warrant_strike) / NULLIF(p.warrant_strike, 0) * 100 * 100) / 100 AS moneyness_pct,
       round((p.warrant_strike - s.spot) / NULLIF(s.spot, 0) * 100 * 100) / 100 AS distance_to_strike_pct,
       CASE WHEN s.spot >= p.warrant_strike THEN 'ITM'
            WHEN s.spot >= CAST(0.9 AS DOUBLE) * p.warrant_strike THEN 'NEAR_MONEY' ELSE 'OTM' END AS moneyness,
       CASE WHEN p.warrant_expiry - s.pull_date > 120 THEN 'LOW'
            WHEN p.warrant_expiry - s.pull_date > 60 THEN 'MEDIUM' ELSE 'HIGH' END AS theta_regime,
       s.spot * p.share_qty AS share_position_value,
       greatest(0, s.spot - p.warrant_strike) * p.warrant_qty + s.spot * p.share_qty AS total_position_value,
       i.iv_atm, i.iv_percentile_252d, i.iv_regime, i.history_days AS iv_history_days
FROM positions p
JOIN daily_snapshot s ON s.ticker = p.ticker
LEFT JOIN iv_percentile i ON i.pull_date = s.pull_date AND i.ticker = s.ticker AND i.expiry_bucket = 'NEAR'
