SELECT pull_date, ticker, expiry, dte, series_type, call_gex, put_gex, net_gex, total_oi,
       abs(net_gex) / NULLIF(sum(abs(net_gex)) OVER (PARTITION BY pull_date, ticker), 0) AS abs_gex_share
FROM (SELECT pull_date, ticker, expiry, dte, series_type,
             coalesce(sum(gex_contribution) FILTER (WHERE option_type = 'call'), 0) AS call_gex,
             coalesce(sum(gex_contribution) FILTER (WHERE option_type = 'put'), 0) AS put_gex,
             sum(gex_contribution) AS net_gex, CAST(sum(open_interest) AS BIGINT) AS total_oi
      FROM contract_facts GROUP BY pull_date, ticker, expiry, dte, series_type)
