SELECT f.trade_date, f.ticker, f.close, f.atr14, x.adx14, p.atr_percentile_60d,
       CASE WHEN x.adx14 >= 25 AND p.atr_percentile_60d > 75 THEN 'STRONG_TREND'
            WHEN x.adx14 >= 25 THEN 'TRENDING'
            WHEN p.atr_percentile_60d < 25 THEN 'LOW_VOL_RANGE' ELSE 'RANGING' END AS regime
FROM bar_facts f
JOIN adx x ON x.ticker = f.ticker AND x.trade_date = f.trade_date
JOIN atr_percentile p ON p.ticker = f.ticker AND p.trade_date = f.trade_date
WHERE f.atr14 IS NOT NULL
