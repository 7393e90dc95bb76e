WITH s AS (SELECT pull_date, ticker, max(spot) AS spot FROM contract_facts f
           WHERE pull_ts_utc = (SELECT max(g.pull_ts_utc) FROM contract_facts g WHERE (g.pull_date, g.ticker) = (f.pull_date, f.ticker)) GROUP BY ALL),
c AS (SELECT f.pull_date, f.ticker, s.spot, p, s.spot * (p / 100) AS x, implied_vol * sqrt(dte / 365) AS v, strike, open_interest AS oi, option_type
      FROM contract_facts f JOIN s USING (pull_date, ticker) CROSS JOIN range(80, 121) r(p)
      WHERE implied_vol > 0 AND strike > 0 AND s.spot > 0),
e AS (SELECT pull_date, ticker, spot, p, x, sum(CASE option_type WHEN 'call' THEN 1 ELSE -1 END * oi * x
             * exp(-power(ln(x / strike) / v + v / 2, 2) / 2) / sqrt(2 * pi()) / v) AS gex FROM c GROUP BY ALL),
n AS (SELECT *, lead(x) OVER w AS x2, lead(gex) OVER w AS gex2 FROM e WHERE gex <> 0 WINDOW w AS (PARTITION BY pull_date, ticker ORDER BY p)),
z AS (SELECT pull_date, ticker, x - gex * (x2 - x) / (gex2 - gex) AS zero, spot FROM n WHERE sign(gex) = -sign(gex2)),
b AS (SELECT * FROM z QUALIFY row_number() OVER (PARTITION BY pull_date, ticker ORDER BY abs(zero - spot), zero) = 1)
SELECT e.pull_date, e.ticker, e.spot, e.gex AS spot_gex, b.zero AS flip_level, (b.zero - e.spot) / e.spot * 100 AS flip_distance_pct
FROM e LEFT JOIN b USING (pull_date, ticker) WHERE p = 100
