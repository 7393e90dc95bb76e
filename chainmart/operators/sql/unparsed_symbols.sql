SELECT ticker, CAST(rank AS INTEGER) AS rank, pull_date, option_symbol, symbol_length, open_interest, bid, ask, gamma
FROM (SELECT ticker, pull_date, option_symbol, CAST(length(option_symbol) AS INTEGER) AS symbol_length,
             open_interest, bid, ask, gamma,
             row_number() OVER (PARTITION BY ticker ORDER BY open_interest DESC NULLS LAST, option_symbol, pull_date, pull_ts_utc) AS rank
      FROM _chain_decoded WHERE expiry IS NULL)
WHERE rank <= 20
