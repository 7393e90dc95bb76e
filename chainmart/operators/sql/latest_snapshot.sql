SELECT * FROM daily_snapshot d
WHERE d.pull_date = (SELECT max(pull_date) FROM daily_snapshot e WHERE e.ticker = d.ticker)
