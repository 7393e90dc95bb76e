SELECT f.pull_date, p.position_id, p.ticker, f.spot, p.warrant_strike, p.warrant_expiry, f.dte,
       coalesce(f.mid_price, f.theo, f.last_trade_price) AS warrant_mark,
       coalesce(f.mid_price, f.theo, f.last_trade_price) * p.warrant_qty AS warrant_market_value,
       lag(coalesce(f.mid_price, f.theo, f.last_trade_price) * p.warrant_qty)
         OVER (PARTITION BY p.position_id ORDER BY f.pull_date) AS prior_market_value,
       coalesce(f.mid_price, f.theo, f.last_trade_price) * p.warrant_qty
         - coalesce(lag(coalesce(f.mid_price, f.theo, f.last_trade_price) * p.warrant_qty)
                      OVER (PARTITION BY p.position_id ORDER BY f.pull_date), 0) AS daily_unrealized_pnl,
       f.implied_vol, f.delta, f.theta, f.vega,
       f.delta * p.warrant_qty AS position_delta, f.theta * p.warrant_qty AS position_theta,
       f.vega * p.warrant_qty AS position_vega
FROM contract_facts f
JOIN positions p ON p.ticker = f.ticker AND p.warrant_strike = f.strike AND p.warrant_expiry = f.expiry
WHERE f.option_type = 'call'
