SELECT s.pull_date, s.ticker, s.total_contracts, s.total_volume, s.call_volume, s.put_volume,
       round(s.call_volume / NULLIF(s.put_volume, 0) * 100) / 100 AS volume_call_put_ratio,
       s.unusual_flow_count, s.unusual_flow_volume, s.unusual_delta_volume,
       s.position_build_count, s.position_build_oi_delta, b.strike AS top_build_strike,
       CASE WHEN s.unusual_flow_count >= 5 THEN 'HIGH_ACTIVITY'
            WHEN s.unusual_flow_count >= 2 THEN 'MODERATE_ACTIVITY' ELSE 'NORMAL' END AS flow_signal
FROM (SELECT pull_date, ticker, CAST(count(*) AS BIGINT) AS total_contracts,
             CAST(coalesce(sum(volume), 0) AS BIGINT) AS total_volume,
             CAST(coalesce(sum(volume) FILTER (WHERE option_type = 'call'), 0) AS BIGINT) AS call_volume,
             CAST(coalesce(sum(volume) FILTER (WHERE option_type = 'put'), 0) AS BIGINT) AS put_volume,
             CAST(count(*) FILTER (WHERE flow_pressure_label = 'UNUSUAL_FLOW') AS BIGINT) AS unusual_flow_count,
             CAST(coalesce(sum(volume) FILTER (WHERE flow_pressure_label = 'UNUSUAL_FLOW'), 0) AS BIGINT) AS unusual_flow_volume,
             coalesce(sum(delta_weighted_volume) FILTER (WHERE flow_pressure_label = 'UNUSUAL_FLOW'), 0) AS unusual_delta_volume,
             CAST(count(*) FILTER (WHERE flow_pressure_label = 'POSITION_BUILD') AS BIGINT) AS position_build_count,
             CAST(coalesce(sum(oi_delta_1d) FILTER (WHERE flow_pressure_label = 'POSITION_BUILD'), 0) AS BIGINT) AS position_build_oi_delta
      FROM flow_pressure GROUP BY pull_date, ticker) s
LEFT JOIN (SELECT pull_date, ticker, strike FROM flow_pressure WHERE flow_pressure_label = 'POSITION_BUILD'
           QUALIFY row_number() OVER (PARTITION BY pull_date, ticker ORDER BY abs(oi_delta_1d) DESC, strike, expiry) = 1) b
  ON b.pull_date = s.pull_date AND b.ticker = s.ticker
