WITH p AS (SELECT h.position_id, h.ticker, f.pull_date, f.spot, f.delta * h.warrant_qty + h.share_qty AS d, f.gamma / 2 * h.warrant_qty AS g
           FROM positions h JOIN contract_facts f ON f.ticker = h.ticker AND f.strike = h.warrant_strike AND f.expiry = h.warrant_expiry AND f.option_type = 'call'
           WHERE f.delta IS NOT NULL AND f.gamma IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY h.position_id ORDER BY f.pull_date DESC) = 1),
m AS (SELECT ticker, trade_date, close / lag(close) OVER (PARTITION BY ticker ORDER BY trade_date) - 1 AS r FROM bar_facts WHERE close > 0),
s AS (SELECT p.*, d * spot * r + g * (spot * r) ** 2 AS pnl FROM p JOIN m ON m.ticker = p.ticker AND m.trade_date <= p.pull_date AND r IS NOT NULL),
k AS (SELECT *, row_number() OVER (PARTITION BY position_id ORDER BY pnl) AS k, count(*) OVER (PARTITION BY position_id) AS n FROM s)
SELECT position_id, ticker, pull_date, spot, any_value(n) AS moves, -min(pnl) FILTER (WHERE 100 * k >= 5 * n) AS var_95,
       -min(pnl) FILTER (WHERE 100 * k >= n) AS var_99, -min(pnl) AS worst_loss FROM k GROUP BY position_id, ticker, pull_date, spot
