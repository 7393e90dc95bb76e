SELECT pull_date, ticker, expiry, strike AS max_pain_strike, pain AS min_pain
FROM (
  SELECT k.pull_date, k.ticker, k.expiry, k.strike,
         CAST(100 * coalesce(sum(
           CASE WHEN f.option_type = 'call' AND f.strike < k.strike
                  THEN (CAST(k.strike AS DECIMAL(18,3)) - CAST(f.strike AS DECIMAL(18,3))) * f.open_interest
                WHEN f.option_type = 'put' AND f.strike > k.strike
                  THEN (CAST(f.strike AS DECIMAL(18,3)) - CAST(k.strike AS DECIMAL(18,3))) * f.open_interest
                ELSE 0 END), 0) AS DOUBLE) AS pain
  FROM (SELECT DISTINCT pull_date, ticker, expiry, strike FROM contract_facts) k
  JOIN contract_facts f ON f.pull_date = k.pull_date AND f.ticker = k.ticker AND f.expiry = k.expiry
  GROUP BY k.pull_date, k.ticker, k.expiry, k.strike)
QUALIFY row_number() OVER (PARTITION BY pull_date, ticker, expiry ORDER BY pain, strike) = 1
