SELECT * FROM (
  SELECT pull_date, ticker, CAST(count(*) AS BIGINT) AS total,
         count(*) FILTER (WHERE gamma IS NULL) / count(*) AS null_gamma_rate,
         count(*) FILTER (WHERE delta IS NULL) / count(*) AS null_delta_rate,
         count(*) FILTER (WHERE implied_vol IS NULL) / count(*) AS null_iv_rate
  FROM contract_facts GROUP BY pull_date, ticker)
WHERE null_gamma_rate > 0.05 OR null_delta_rate > 0.05 OR null_iv_rate > 0.05
