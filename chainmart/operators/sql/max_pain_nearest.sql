SELECT pull_date, ticker, expiry, max_pain_strike
FROM max_pain_by_expiry
QUALIFY row_number() OVER (PARTITION BY pull_date, ticker ORDER BY expiry) = 1
