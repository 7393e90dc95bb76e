SELECT pull_date, ticker, expiry, strike AS max_pain_strike, pain AS min_pain
FROM pain_curve
QUALIFY row_number() OVER (PARTITION BY pull_date, ticker, expiry ORDER BY pain, strike) = 1
