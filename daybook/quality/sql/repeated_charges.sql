SELECT transaction_id, lag(transaction_id) OVER in_order AS previous_id, user_id, amount,
       upper(currency) AS currency,
       (epoch_us(txn_time) - epoch_us(lag(txn_time) OVER in_order)) / 1e6 AS gap_seconds
FROM newest
WHERE user_id IS NOT NULL AND amount IS NOT NULL AND currency IS NOT NULL AND txn_time IS NOT NULL
WINDOW in_order AS (PARTITION BY user_id, amount, upper(currency) ORDER BY txn_time, transaction_id)
QUALIFY gap_seconds <= 60
