SELECT pull_date, ticker, expiry, strike, option_type, count(*) AS row_count, list(option_symbol ORDER BY option_symbol) AS option_symbols
FROM contract_facts GROUP BY ALL HAVING count(*) > 1
