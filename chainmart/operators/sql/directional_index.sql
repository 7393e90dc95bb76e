SELECT trade_date, ticker, plus_dm, minus_dm, plus_di, minus_di,
       CASE WHEN plus_di + minus_di = 0 THEN 0 ELSE abs(plus_di - minus_di) / (plus_di + minus_di) * 100 END AS dx
FROM (SELECT *,
             CASE WHEN avg(tr) OVER w = 0 THEN 0 ELSE avg(plus_dm) OVER w / avg(tr) OVER w * 100 END AS plus_di,
             CASE WHEN avg(tr) OVER w = 0 THEN 0 ELSE avg(minus_dm) OVER w / avg(tr) OVER w * 100 END AS minus_di
      FROM (SELECT *,
                   CASE WHEN up > down AND up > 0 THEN up ELSE 0 END AS plus_dm,
                   CASE WHEN down > up AND down > 0 THEN down ELSE 0 END AS minus_dm
            FROM (SELECT *, high - lag(high) OVER v AS up, lag(low) OVER v - low AS down
                  FROM bar_facts WHERE atr14 IS NOT NULL
                  WINDOW v AS (PARTITION BY ticker ORDER BY trade_date)))
      WINDOW w AS (PARTITION BY ticker ORDER BY trade_date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW))
