SELECT pull_date, ticker, sum(net_gex) AS net_gex, max(strike) FILTER (WHERE gex_rank = 1) AS top_gex_strike
FROM strike_gex GROUP BY pull_date, ticker
