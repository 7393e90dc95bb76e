SELECT trade_date, ticker, prev_trade_date, prev_regime, regime, adx14, atr_percentile_60d
FROM (SELECT *, lag(regime) OVER w AS prev_regime, lag(trade_date) OVER w AS prev_trade_date
      FROM market_regime WINDOW w AS (PARTITION BY ticker ORDER BY trade_date))
WHERE prev_regime IS NOT NULL AND prev_regime <> regime
