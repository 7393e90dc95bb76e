SELECT d AS date_key, CAST(isodow(d) - 1 AS INTEGER) AS dow,
       isodow(d) <= 5 AND (h.date_key IS NULL OR h.early) AS is_trading_day,
       h.date_key IS NOT NULL AS is_holiday, coalesce(h.early, false) AS is_early_close, h.holiday_name,
       coalesce(e.fomc, false) AS has_fomc, coalesce(e.nfp, false) AS has_nfp,
       coalesce(e.cpi, false) AS has_cpi, coalesce(e.earnings, false) AS has_earnings,
       CAST(weekofyear(d) AS INTEGER) AS week_of_year, CAST(month(d) AS INTEGER) AS month,
       CAST(quarter(d) AS INTEGER) AS quarter, CAST(year(d) AS INTEGER) AS year
FROM (SELECT CAST(generate_series AS DATE) AS d
      FROM generate_series(DATE '2024-01-01', DATE '2027-12-31', INTERVAL 1 DAY)) s
LEFT JOIN (SELECT holiday_date AS date_key, bool_or(coalesce(early_close, false)) AS early, min(holiday_name) AS holiday_name
           FROM holidays WHERE holiday_date IS NOT NULL GROUP BY holiday_date) h ON h.date_key = s.d
LEFT JOIN (SELECT event_date, bool_or(event_type = 'FOMC') AS fomc, bool_or(event_type = 'NFP') AS nfp,
                  bool_or(event_type = 'CPI') AS cpi, bool_or(event_type = 'EARNINGS') AS earnings
           FROM market_events GROUP BY event_date) e ON e.event_date = s.d
