WITH s AS (
    SELECT 'gex_regime' AS signal, ticker, pull_date AS d, gex_regime AS label FROM gex_trend
    UNION ALL SELECT 'alert_type', ticker, pull_date, alert_type FROM gex_flip_alerts
    UNION ALL SELECT 'flow_signal', ticker, pull_date, flow_signal FROM flow_summary
    UNION ALL SELECT 'iv_regime', ticker, pull_date, iv_regime FROM iv_percentile WHERE expiry_bucket = 'NEAR'
    UNION ALL SELECT 'regime', ticker, trade_date,
        CASE WHEN adx14 >= 25 AND atr_percentile_trailing > 75 THEN 'STRONG_TREND' WHEN adx14 >= 25 THEN 'TRENDING'
             WHEN atr_percentile_trailing < 25 THEN 'LOW_VOL_RANGE' ELSE 'RANGING' END
    FROM adx JOIN atr_percentile_trailing USING (ticker, trade_date)),
p AS (SELECT ticker, trade_date AS d, close, row_number() OVER (PARTITION BY ticker ORDER BY trade_date) AS i FROM bar_facts WHERE close > 0)
SELECT signal, label, h.horizon, count(*) AS observations, count(DISTINCT s.ticker) AS tickers, avg(q.close / p.close - 1) AS mean_return,
       median(q.close / p.close - 1) AS median_return, avg(CASE WHEN q.close / p.close - 1 > 0 THEN 1.0 ELSE 0.0 END) AS hit_rate
FROM s JOIN p USING (ticker, d) CROSS JOIN (VALUES (1), (5), (20)) h(horizon) JOIN p q ON q.ticker = s.ticker AND q.i = p.i + h.horizon
GROUP BY signal, label, h.horizon
