SELECT pull_date, ticker, option_symbol, expiry, option_type, strike FROM _chain_decoded
