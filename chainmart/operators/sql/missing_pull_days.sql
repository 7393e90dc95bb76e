SELECT s.ticker, c.date_key AS missing_date
FROM (SELECT ticker, min(pull_date) AS first_date, max(pull_date) AS last_date FROM chain_quotes GROUP BY ticker) s
JOIN trading_calendar c ON c.is_trading_day AND c.date_key > s.first_date AND c.date_key < s.last_date
WHERE NOT EXISTS (SELECT 1 FROM chain_quotes q WHERE q.ticker = s.ticker AND q.pull_date = c.date_key)
