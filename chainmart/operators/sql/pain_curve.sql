-- Pairwise form: every candidate strike against every fact of its expiry,
-- in exact decimals.
SELECT k.pull_date, k.ticker, k.expiry, k.strike, CAST(k.row_count AS BIGINT) AS row_count,
       CAST(100 * k.row_count * coalesce(sum(
         CASE WHEN f.option_type = 'call' AND f.strike < k.strike
                THEN (CAST(k.strike AS DECIMAL(18,3)) - CAST(f.strike AS DECIMAL(18,3))) * f.open_interest
              WHEN f.option_type = 'put' AND f.strike > k.strike
                THEN (CAST(f.strike AS DECIMAL(18,3)) - CAST(k.strike AS DECIMAL(18,3))) * f.open_interest
              ELSE 0 END), 0) AS DOUBLE) AS pain
FROM (SELECT pull_date, ticker, expiry, strike, count(*) AS row_count
      FROM contract_facts GROUP BY pull_date, ticker, expiry, strike) k
JOIN contract_facts f ON f.pull_date = k.pull_date AND f.ticker = k.ticker AND f.expiry = k.expiry
GROUP BY k.pull_date, k.ticker, k.expiry, k.strike, k.row_count
