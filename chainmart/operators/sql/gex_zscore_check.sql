SELECT * FROM (
  SELECT d.pull_date, d.ticker, d.net_gex, CAST(count(p.net_gex) AS BIGINT) AS prior_count,
         avg(p.net_gex) AS prior_mean, stddev_samp(p.net_gex) AS prior_stddev,
         abs(d.net_gex - avg(p.net_gex)) / NULLIF(stddev_samp(p.net_gex), 0) AS z_score
  FROM daily_net_gex d
  LEFT JOIN daily_net_gex p ON p.ticker = d.ticker AND p.pull_date BETWEEN d.pull_date - 5 AND d.pull_date - 1
  WHERE d.pull_date = (SELECT max(pull_date) FROM daily_net_gex x WHERE x.ticker = d.ticker)
  GROUP BY d.pull_date, d.ticker, d.net_gex)
WHERE prior_count >= 3 AND prior_stddev > 0 AND z_score > 3
