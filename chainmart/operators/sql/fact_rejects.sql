SELECT pull_date, ticker, option_symbol, pull_ts_utc,
       CASE WHEN rn > 1 THEN 'superseded'
            WHEN expiry IS NULL OR strike IS NULL THEN 'undecodable'
            WHEN underlying_close IS NULL THEN 'no_spot'
            WHEN open_interest IS NULL OR open_interest <= 0 THEN 'no_open_interest'
            WHEN expiry - pull_date <= 7 THEN 'near_expiry' END AS reason
FROM (SELECT *, row_number() OVER (PARTITION BY pull_date, option_symbol ORDER BY pull_ts_utc DESC, underlying_close DESC NULLS LAST, open_interest DESC NULLS LAST, volume DESC NULLS LAST, ticker DESC NULLS LAST, bid DESC NULLS LAST, ask DESC NULLS LAST, iv DESC NULLS LAST, delta DESC NULLS LAST, gamma DESC NULLS LAST, theta DESC NULLS LAST, vega DESC NULLS LAST, rho DESC NULLS LAST, theo DESC NULLS LAST, last_trade_price DESC NULLS LAST) AS rn
      FROM _chain_decoded)
WHERE rn > 1 OR expiry IS NULL OR strike IS NULL OR underlying_close IS NULL
   OR open_interest IS NULL OR open_interest <= 0 OR expiry - pull_date <= 7
