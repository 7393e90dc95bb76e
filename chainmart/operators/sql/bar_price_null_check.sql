SELECT trade_date, ticker,
       list_filter([CASE WHEN open IS NULL THEN 'open' END, CASE WHEN high IS NULL THEN 'high' END,
                    CASE WHEN low IS NULL THEN 'low' END, CASE WHEN close IS NULL THEN 'close' END],
                   lambda x: x IS NOT NULL) AS null_columns
FROM bar_facts
WHERE open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL
