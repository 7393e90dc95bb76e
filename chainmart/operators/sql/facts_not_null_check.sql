SELECT pull_date, option_symbol,
       list_filter([CASE WHEN pull_date IS NULL THEN 'pull_date' END, CASE WHEN ticker IS NULL THEN 'ticker' END,
                    CASE WHEN option_symbol IS NULL THEN 'option_symbol' END, CASE WHEN expiry IS NULL THEN 'expiry' END,
                    CASE WHEN strike IS NULL THEN 'strike' END, CASE WHEN option_type IS NULL THEN 'option_type' END,
                    CASE WHEN spot IS NULL THEN 'spot' END, CASE WHEN dte IS NULL THEN 'dte' END,
                    CASE WHEN gex_contribution IS NULL THEN 'gex_contribution' END,
                    CASE WHEN series_type IS NULL THEN 'series_type' END], lambda x: x IS NOT NULL) AS null_columns
FROM contract_facts
WHERE pull_date IS NULL OR ticker IS NULL OR option_symbol IS NULL OR expiry IS NULL OR strike IS NULL
   OR option_type IS NULL OR spot IS NULL OR dte IS NULL OR gex_contribution IS NULL OR series_type IS NULL
