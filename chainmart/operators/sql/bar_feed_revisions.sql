SELECT f.trade_date, f.ticker,
       list_filter([CASE WHEN f.open IS DISTINCT FROM b.open THEN 'open' END, CASE WHEN f.high IS DISTINCT FROM b.high THEN 'high' END,
                    CASE WHEN f.low IS DISTINCT FROM b.low THEN 'low' END, CASE WHEN f.close IS DISTINCT FROM b.close THEN 'close' END,
                    CASE WHEN f.volume IS DISTINCT FROM b.volume THEN 'volume' END], lambda x: x IS NOT NULL) AS changed_columns,
       b.close AS stored_close, f.close AS fetched_close, CASE WHEN b.close <> 0 THEN (f.close - b.close) / b.close * 100 END AS close_change_pct
FROM (SELECT DISTINCT trade_date, ticker, open, high, low, close, volume FROM bars_normalize) f JOIN bar_facts b USING (trade_date, ticker)
WHERE (f.open, f.high, f.low, f.close, f.volume) IS DISTINCT FROM (b.open, b.high, b.low, b.close, b.volume)
