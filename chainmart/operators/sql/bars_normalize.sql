SELECT CAST(b."Date" AS DATE) AS trade_date, b.ticker, 'feed_b' AS provider, b.source_symbol,
       b."Open" AS open, b."High" AS high, b."Low" AS low, b."Close" AS close, b."Volume" AS volume,
       (SELECT CAST(max(CAST("Date" AS DATE)) + 1 AS TIMESTAMP) FROM bar_feed) AS pull_ts_utc
FROM bar_feed b
