-- One stored bar per (ticker, trade_date): the latest load.
SELECT * FROM bar_history
QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY pull_ts_utc DESC, close DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST, open DESC NULLS LAST, volume DESC NULLS LAST, provider DESC NULLS LAST, source_symbol DESC NULLS LAST) = 1
