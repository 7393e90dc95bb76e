SELECT ticker, pull_date, CAST(rank AS INTEGER) AS rank, strike, total_oi, call_oi, put_oi
FROM (SELECT ticker, pull_date, strike, CAST(sum(open_interest) AS BIGINT) AS total_oi,
             CAST(coalesce(sum(open_interest) FILTER (WHERE option_type = 'call'), 0) AS BIGINT) AS call_oi,
             CAST(coalesce(sum(open_interest) FILTER (WHERE option_type = 'put'), 0) AS BIGINT) AS put_oi,
             row_number() OVER (PARTITION BY ticker ORDER BY sum(open_interest) DESC, strike) AS rank
      FROM contract_facts f
      WHERE pull_date = (SELECT max(pull_date) FROM contract_facts g WHERE g.ticker = f.ticker)
      GROUP BY ticker, pull_date, strike)
WHERE rank <= 10
