-- Raw chain rows with the symbol decoded: root as long as the ticker, then
-- yyMMdd, side letter and the strike in thousandths.
SELECT c.*,
       CASE WHEN length(option_symbol) = length(ticker) + 15
             AND regexp_full_match(substr(option_symbol, length(ticker) + 1, 6), '[0-9]{6}')
            THEN CAST(try_strptime('20' || substr(option_symbol, length(ticker) + 1, 6), '%Y%m%d') AS DATE) END AS expiry,
       CASE WHEN length(option_symbol) = length(ticker) + 15 THEN
            CASE substr(option_symbol, length(ticker) + 7, 1) WHEN 'C' THEN 'call' WHEN 'P' THEN 'put' END END AS option_type,
       CASE WHEN length(option_symbol) = length(ticker) + 15
             AND regexp_full_match(substr(option_symbol, length(ticker) + 8, 8), '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN
            TRY_CAST(substr(option_symbol, length(ticker) + 8, 8) AS DOUBLE) / 1000 END AS strike
FROM chain_quotes c
