SELECT l.pull_date, l.ticker, l.expiry, l.strike, l.option_type, l.option_symbol, l.bid, l.ask,
       CASE WHEN l.bid > 0 AND l.ask > 0 THEN (l.bid + l.ask) / 2 ELSE l.last_trade_price END AS mid_price,
       l.last_trade_price, CAST(coalesce(l.volume, 0) AS INTEGER) AS volume, l.open_interest,
       l.iv AS implied_vol, l.delta, l.gamma, l.theta, l.vega, l.rho, l.theo,
       CAST(l.expiry - l.pull_date AS INTEGER) AS dte, l.underlying_close AS spot,
       CASE WHEN l.option_type = 'call' THEN 1 ELSE -1 END
         * (coalesce(l.gamma, 0) * l.open_interest * 100 * (l.underlying_close * l.underlying_close) * CAST(0.01 AS DOUBLE)) AS gex_contribution,
       CASE WHEN EXISTS (SELECT 1 FROM positions p WHERE p.ticker = l.ticker AND p.warrant_expiry = l.expiry) THEN 'WARRANT'
            WHEN l.expiry - l.pull_date > 365 THEN 'LEAP' ELSE 'MONTHLY' END AS series_type,
       l.pull_ts_utc
FROM (SELECT * FROM _chain_decoded
      QUALIFY row_number() OVER (PARTITION BY pull_date, option_symbol ORDER BY pull_ts_utc DESC, underlying_close DESC NULLS LAST, open_interest DESC NULLS LAST, volume DESC NULLS LAST, ticker DESC NULLS LAST, bid DESC NULLS LAST, ask DESC NULLS LAST, iv DESC NULLS LAST, delta DESC NULLS LAST, gamma DESC NULLS LAST, theta DESC NULLS LAST, vega DESC NULLS LAST, rho DESC NULLS LAST, theo DESC NULLS LAST, last_trade_price DESC NULLS LAST) = 1) l
WHERE l.expiry IS NOT NULL AND l.strike IS NOT NULL AND l.underlying_close IS NOT NULL
  AND l.open_interest > 0 AND l.expiry - l.pull_date > 7
