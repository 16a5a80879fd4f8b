SELECT * FROM daily_transactions
WHERE currency IS NULL OR NOT regexp_full_match(currency, '[A-Za-z]{3}')
