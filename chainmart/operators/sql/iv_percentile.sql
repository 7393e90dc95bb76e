SELECT a.pull_date, a.ticker, a.expiry_bucket, a.spot, a.iv_atm, a.atm_strike,
       CAST(count(*) AS BIGINT) AS history_days,
       CASE WHEN count(*) >= 252 AND count(*) > 1
            THEN round(CAST(100 AS DOUBLE) * count(*) FILTER (WHERE h.iv_atm < a.iv_atm) / (count(*) - 1) * 100) / 100 END
         AS iv_percentile_252d,
       CAST(round(avg(CAST(h.iv_atm AS DECIMAL(24,12))), 6) AS DOUBLE) AS iv_avg_trailing,
       min(h.iv_atm) AS iv_min_trailing, max(h.iv_atm) AS iv_max_trailing,
       CASE WHEN count(*) < 252 THEN 'INSUFFICIENT_DATA'
            WHEN CAST(100 AS DOUBLE) * count(*) FILTER (WHERE h.iv_atm < a.iv_atm) / (count(*) - 1) < 25 THEN 'IV_LOW'
            WHEN CAST(100 AS DOUBLE) * count(*) FILTER (WHERE h.iv_atm < a.iv_atm) / (count(*) - 1) > 75 THEN 'IV_HIGH'
            ELSE 'IV_NORMAL' END AS iv_regime
FROM atm_iv a JOIN atm_iv h
  ON h.ticker = a.ticker AND h.expiry_bucket = a.expiry_bucket AND h.pull_date BETWEEN a.pull_date - 365 AND a.pull_date
GROUP BY a.pull_date, a.ticker, a.expiry_bucket, a.spot, a.iv_atm, a.atm_strike
