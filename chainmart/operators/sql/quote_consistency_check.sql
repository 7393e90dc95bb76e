WITH f AS (SELECT *, CASE WHEN bid > 0 THEN bid END AS b, CASE WHEN ask > 0 THEN ask END AS a,
                  CASE option_type WHEN 'call' THEN spot - strike ELSE strike - spot END AS inner_value
           FROM contract_facts WHERE option_type IS NOT NULL)
SELECT 'crossed' AS check_name, pull_date, ticker, option_symbol, b AS value, a AS compared_with FROM f WHERE b > a
UNION ALL
SELECT 'below_intrinsic', pull_date, ticker, option_symbol, a, inner_value FROM f WHERE spot > 0 AND round(inner_value - a, 6) > 0.01
UNION ALL
SELECT 'strike_order', f.pull_date, f.ticker, f.option_symbol, any_value(f.b), min(o.a)
FROM f JOIN f o ON (o.pull_date, o.ticker, o.expiry, o.option_type) = (f.pull_date, f.ticker, f.expiry, f.option_type)
     AND CASE f.option_type WHEN 'call' THEN o.strike < f.strike ELSE o.strike > f.strike END
GROUP BY f.pull_date, f.ticker, f.option_symbol HAVING any_value(f.b) > min(o.a)
