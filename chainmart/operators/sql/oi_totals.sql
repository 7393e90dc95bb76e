SELECT ticker,
       CAST(coalesce(sum(open_interest) FILTER (WHERE option_type = 'call'), 0) AS BIGINT) AS call_oi,
       CAST(coalesce(sum(open_interest) FILTER (WHERE option_type = 'put'), 0) AS BIGINT) AS put_oi
FROM contract_facts GROUP BY ticker
