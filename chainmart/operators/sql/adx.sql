SELECT trade_date, ticker, dx,
       round(avg(dx) OVER (PARTITION BY ticker ORDER BY trade_date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) * 100) / 100 AS adx14
FROM directional_index
