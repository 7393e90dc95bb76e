SELECT ticker, pull_date, gex_rank, strike, expiry, net_gex, total_oi
FROM strike_gex g
WHERE gex_rank <= 5 AND pull_date = (SELECT max(pull_date) FROM strike_gex h WHERE h.ticker = g.ticker)
