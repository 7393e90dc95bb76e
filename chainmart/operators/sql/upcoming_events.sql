SELECT event_id, event_date, event_type, event_name, impact, ticker
FROM market_events
WHERE event_date BETWEEN (SELECT max(pull_date) FROM chain_quotes) AND (SELECT max(pull_date) FROM chain_quotes) + 14
