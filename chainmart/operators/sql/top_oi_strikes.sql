SELECT pull_date, ticker,
       max(strike) FILTER (WHERE r = 1) AS top_oi_strike_1,
       max(strike) FILTER (WHERE r = 2) AS top_oi_strike_2,
       max(strike) FILTER (WHERE r = 3) AS top_oi_strike_3
FROM (SELECT pull_date, ticker, strike,
             row_number() OVER (PARTITION BY pull_date, ticker ORDER BY sum(open_interest) DESC, strike) AS r
      FROM contract_facts GROUP BY pull_date, ticker, strike)
GROUP BY pull_date, ticker
