WITH f AS (SELECT *, round(abs(delta - CASE option_type WHEN 'put' THEN -0.25 ELSE 0.25 END), 6) AS away FROM contract_facts
           WHERE implied_vol > 0 AND delta IS NOT NULL AND option_type IS NOT NULL),
best AS (SELECT * FROM f WHERE away <= 0.1 QUALIFY row_number() OVER (PARTITION BY pull_date, ticker, expiry, option_type ORDER BY away, strike, implied_vol) = 1)
SELECT d.pull_date, d.ticker, d.expiry, d.dte, p.strike AS put_strike, p.implied_vol AS put_iv, c.strike AS call_strike, c.implied_vol AS call_iv,
       p.implied_vol - c.implied_vol AS skew
FROM (SELECT DISTINCT pull_date, ticker, expiry, dte FROM f) d
LEFT JOIN best p ON (p.pull_date, p.ticker, p.expiry, p.option_type) = (d.pull_date, d.ticker, d.expiry, 'put')
LEFT JOIN best c ON (c.pull_date, c.ticker, c.expiry, c.option_type) = (d.pull_date, d.ticker, d.expiry, 'call')
