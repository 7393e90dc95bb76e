SELECT 'high_below_low' AS check_name, trade_date, ticker, high AS value, low AS compared_with FROM bar_facts WHERE high < low
UNION ALL
SELECT 'price_jump', b.trade_date, b.ticker, b.close, p.close
FROM bar_facts b JOIN bar_facts p ON p.ticker = b.ticker AND p.close > 0
 AND p.trade_date = (SELECT max(x.trade_date) FROM bar_facts x WHERE x.ticker = b.ticker AND x.trade_date < b.trade_date AND x.close > 0)
WHERE b.close > 0 AND greatest(b.close, p.close) > 5 * least(b.close, p.close)
