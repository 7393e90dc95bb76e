WITH p AS (SELECT ticker, trade_date, close / lag(close) OVER w - 1 AS r, lag(trade_date) OVER w AS before, row_number() OVER w AS n
           FROM bar_facts WHERE close > 0 WINDOW w AS (PARTITION BY ticker ORDER BY trade_date)),
m AS (SELECT ticker, avg(abs(r)) AS usual FROM p GROUP BY ticker),
v AS (SELECT ticker, pull_date, iv_atm FROM atm_iv WHERE expiry_bucket = 'NEAR'),
e AS (SELECT DISTINCT event_date, upper(trim(event_type)) AS event_type, ticker FROM market_events),
z AS (SELECT e.event_date, e.event_type, e.ticker AS own, p.ticker, min(p.n) AS n
      FROM e JOIN p ON p.trade_date BETWEEN e.event_date AND e.event_date + 4 AND (e.ticker IS NULL OR e.ticker = p.ticker) GROUP BY ALL)
SELECT z.event_type, CAST(p.n - z.n AS INTEGER) AS day_offset, count(*) AS observations, avg(p.r) AS mean_return,
       avg(CASE WHEN m.usual <> 0 THEN abs(p.r) / m.usual END) AS mean_relative_move, avg(a.iv_atm - b.iv_atm) AS mean_iv_change
FROM z JOIN p ON p.ticker = z.ticker AND p.n BETWEEN z.n - 5 AND z.n + 5 JOIN m ON m.ticker = p.ticker
LEFT JOIN v a ON (a.ticker, a.pull_date) = (p.ticker, p.trade_date)
LEFT JOIN v b ON (b.ticker, b.pull_date) = (p.ticker, p.before)
WHERE p.r IS NOT NULL GROUP BY ALL
