SELECT trade_date, ticker, open, high, low, close, volume,
       round(tr * 10000) / 10000 AS tr,
       CASE WHEN n >= 14 THEN round(atr * 10000) / 10000 END AS atr14
FROM (SELECT *, avg(tr) OVER (PARTITION BY ticker ORDER BY trade_date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS atr,
             row_number() OVER (PARTITION BY ticker ORDER BY trade_date) AS n
      FROM (SELECT *, greatest(high - low, abs(high - prev_close), abs(low - prev_close)) AS tr
            FROM (SELECT *, lag(close) OVER (PARTITION BY ticker ORDER BY trade_date) AS prev_close
                  FROM _bars_latest)))
