SELECT d.pull_date, d.ticker, d.provider, d.pull_ts_utc, o.option AS option_symbol, o.bid,
       CASE WHEN round(o.bid_size) BETWEEN -2147483648 AND 2147483647 THEN CAST(round(o.bid_size) AS INTEGER) END AS bid_size,
       o.ask,
       CASE WHEN round(o.ask_size) BETWEEN -2147483648 AND 2147483647 THEN CAST(round(o.ask_size) AS INTEGER) END AS ask_size,
       o.iv,
       CASE WHEN round(o.open_interest) BETWEEN -2147483648 AND 2147483647 THEN CAST(round(o.open_interest) AS INTEGER) END AS open_interest,
       CASE WHEN round(o.volume) BETWEEN -2147483648 AND 2147483647 THEN CAST(round(o.volume) AS INTEGER) END AS volume,
       o.delta, o.gamma, o.theta, o.vega, o.rho, o.theo, o.change, o.open AS opt_open, o.high AS opt_high,
       o.low AS opt_low, o.tick, o.last_trade_price, o.last_trade_time, o.percent_change, o.prev_day_close,
       d.data.close AS underlying_close, d.timestamp AS feed_timestamp
FROM chain_docs d, unnest(d.data.options) AS u(o)
WHERE o.option IS NOT NULL
