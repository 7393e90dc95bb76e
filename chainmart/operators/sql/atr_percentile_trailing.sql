SELECT a.trade_date, a.ticker, a.atr14, CAST(count(*) AS BIGINT) AS window_rows,
       CASE WHEN count(*) > 1
            THEN round(CAST(100 AS DOUBLE) * count(*) FILTER (WHERE b.atr14 < a.atr14) / (count(*) - 1) * 100) / 100 END
         AS atr_percentile_trailing
FROM (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY trade_date) AS n FROM bar_facts WHERE atr14 IS NOT NULL) a
JOIN (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY trade_date) AS n FROM bar_facts WHERE atr14 IS NOT NULL) b
  ON b.ticker = a.ticker AND b.n BETWEEN a.n - 59 AND a.n
GROUP BY a.trade_date, a.ticker, a.atr14
