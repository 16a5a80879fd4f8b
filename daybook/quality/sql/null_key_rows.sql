SELECT *, concat_ws(',', if(transaction_id IS NULL, 'transaction_id', NULL),
                    if(amount IS NULL, 'amount', NULL),
                    if(currency IS NULL, 'currency', NULL)) AS null_fields
FROM daily_transactions
WHERE transaction_id IS NULL OR amount IS NULL OR currency IS NULL
