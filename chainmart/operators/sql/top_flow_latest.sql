SELECT ticker, pull_date, CAST(rank AS INTEGER) AS rank, option_symbol, strike, expiry, option_type, volume,
       open_interest, oi_delta_1d, flow_pressure_label
FROM (SELECT f.*, row_number() OVER (PARTITION BY ticker ORDER BY abs(oi_delta_1d) DESC, strike, expiry, option_type) AS rank
      FROM flow_pressure f
      WHERE flow_pressure_label IN ('UNUSUAL_FLOW', 'POSITION_BUILD')
        AND pull_date = (SELECT max(pull_date) FROM flow_pressure g WHERE g.ticker = f.ticker))
WHERE rank <= 5
