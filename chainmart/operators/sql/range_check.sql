SELECT DISTINCT 'spot' AS check_name, pull_date, ticker, CAST(NULL AS VARCHAR) AS expiry_bucket, spot AS value
FROM contract_facts WHERE spot < 5 OR spot > 500
UNION ALL
SELECT 'iv_percentile', pull_date, ticker, expiry_bucket, iv_percentile_252d
FROM iv_percentile WHERE iv_percentile_252d < 0 OR iv_percentile_252d > 100
