WITH c AS (SELECT ticker, trade_date, ln(close / lag(close) OVER (PARTITION BY ticker ORDER BY trade_date)) AS r FROM bar_facts WHERE close > 0),
before AS (SELECT a.pull_date, a.ticker, a.expiry_bucket, c.r FROM atm_iv a JOIN c ON c.ticker = a.ticker AND c.trade_date <= a.pull_date AND c.r IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY a.pull_date, a.ticker, a.expiry_bucket ORDER BY c.trade_date DESC) <= 20),
later AS (SELECT a.pull_date, a.ticker, a.expiry_bucket, c.r FROM atm_iv a JOIN c ON c.ticker = a.ticker AND c.trade_date > a.pull_date AND c.r IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY a.pull_date, a.ticker, a.expiry_bucket ORDER BY c.trade_date) <= 20),
b AS (SELECT pull_date, ticker, expiry_bucket, CASE WHEN count(*) = 20 THEN stddev_samp(r) * sqrt(252) END AS v FROM before GROUP BY ALL),
n AS (SELECT pull_date, ticker, expiry_bucket, CASE WHEN count(*) = 20 THEN stddev_samp(r) * sqrt(252) END AS v FROM later GROUP BY ALL)
SELECT a.pull_date, a.ticker, a.expiry_bucket, a.iv_atm, b.v AS realized_vol, n.v AS next_realized_vol, a.iv_atm - b.v AS iv_premium, a.iv_atm - n.v AS earned_premium
FROM atm_iv a LEFT JOIN b USING (pull_date, ticker, expiry_bucket) LEFT JOIN n USING (pull_date, ticker, expiry_bucket)
