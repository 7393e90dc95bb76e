SELECT f.pull_date, f.ticker, f.option_symbol, f.expiry,
       p.dow AS pull_dow, p.is_trading_day AS pull_is_trading_day, p.has_fomc AS pull_has_fomc,
       p.has_nfp AS pull_has_nfp, p.has_cpi AS pull_has_cpi, p.has_earnings AS pull_has_earnings,
       x.dow AS expiry_dow, x.is_trading_day AS expiry_is_trading_day, x.is_holiday AS expiry_is_holiday
FROM contract_facts f
LEFT JOIN trading_calendar p ON p.date_key = f.pull_date
LEFT JOIN trading_calendar x ON x.date_key = f.expiry
