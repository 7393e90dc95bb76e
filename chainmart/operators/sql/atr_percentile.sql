-- Percent rank from counts: bars with a smaller ATR over all bars but one.
SELECT a.trade_date, a.ticker, a.atr14,
       CASE WHEN n.n = 1 THEN 0
            ELSE round(CAST(100 AS DOUBLE) * (SELECT count(*) FROM bar_facts b
                                              WHERE b.ticker = a.ticker AND b.atr14 < a.atr14) / (n.n - 1) * 100) / 100 END
         AS atr_percentile_60d
FROM bar_facts a
JOIN (SELECT ticker, count(*) AS n FROM bar_facts WHERE atr14 IS NOT NULL GROUP BY ticker) n ON n.ticker = a.ticker
WHERE a.atr14 IS NOT NULL
