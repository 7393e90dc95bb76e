SELECT pull_date, ticker, strike, expiry, dte, series_type,
       coalesce(sum(gex_contribution) FILTER (WHERE option_type = 'call'), 0) AS call_gex,
       coalesce(sum(gex_contribution) FILTER (WHERE option_type = 'put'), 0) AS put_gex,
       sum(gex_contribution) AS net_gex,
       CAST(sum(open_interest) AS BIGINT) AS total_oi,
       avg(implied_vol) AS avg_iv,
       CAST(row_number() OVER (PARTITION BY pull_date, ticker
                               ORDER BY abs(sum(gex_contribution)) DESC, strike, expiry) AS INTEGER) AS gex_rank
FROM contract_facts
GROUP BY pull_date, ticker, strike, expiry, dte, series_type
