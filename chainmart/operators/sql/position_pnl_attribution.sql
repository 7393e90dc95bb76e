WITH v AS (SELECT f.pull_date, p.position_id, p.ticker, p.warrant_qty AS q, p.share_qty, f.spot, f.implied_vol, f.delta, f.gamma, f.theta, f.vega,
                  coalesce(f.mid_price, f.theo, f.last_trade_price) * p.warrant_qty AS val
           FROM positions p JOIN contract_facts f ON f.ticker = p.ticker AND f.strike = p.warrant_strike AND f.expiry = p.warrant_expiry AND f.option_type = 'call'),
c AS (SELECT v.pull_date, v.position_id, v.ticker, b.pull_date AS prior_date, v.val - b.val AS value_change,
             b.delta * (v.spot - b.spot) * v.q AS delta_pnl, b.gamma / 2 * (v.spot - b.spot) ** 2 * v.q AS gamma_pnl,
             b.theta * (v.pull_date - b.pull_date) * v.q AS theta_pnl, b.vega * 100 * (v.implied_vol - b.implied_vol) * v.q AS vega_pnl,
             (v.spot - b.spot) * v.share_qty AS share_pnl
      FROM v JOIN v b ON b.position_id = v.position_id AND b.pull_date = (SELECT max(z.pull_date) FROM v z WHERE z.position_id = v.position_id AND z.pull_date < v.pull_date))
SELECT pull_date, position_id, ticker, prior_date, value_change, delta_pnl, gamma_pnl, theta_pnl, vega_pnl,
       value_change - delta_pnl - gamma_pnl - theta_pnl - vega_pnl AS unexplained_pnl, share_pnl FROM c
