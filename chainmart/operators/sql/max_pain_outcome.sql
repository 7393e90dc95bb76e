WITH m AS (SELECT * FROM max_pain_by_expiry QUALIFY row_number() OVER (PARTITION BY ticker, expiry ORDER BY pull_date DESC) = 1),
x AS (SELECT m.ticker, m.expiry, m.pull_date, m.max_pain_strike, s.spot, b.trade_date AS settle_date, b.close AS settle_close
      FROM m LEFT JOIN daily_snapshot s USING (ticker, pull_date)
      JOIN bar_facts b ON b.ticker = m.ticker AND b.close IS NOT NULL AND b.trade_date > m.pull_date AND b.trade_date <= m.expiry
      WHERE m.expiry <= (SELECT max(trade_date) FROM bar_facts z WHERE z.ticker = m.ticker)
      QUALIFY row_number() OVER (PARTITION BY m.ticker, m.expiry ORDER BY b.trade_date DESC) = 1)
SELECT *, abs(spot - max_pain_strike) AS distance_before, abs(settle_close - max_pain_strike) AS distance_at_expiry,
       abs(spot - max_pain_strike) - abs(settle_close - max_pain_strike) > 1e-9 AS converged FROM x
