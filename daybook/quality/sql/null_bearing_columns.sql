SELECT ingest_date, column_name, n_null
FROM (
    SELECT ingest_date, count(*) - count(transaction_id) AS transaction_id,
           count(*) - count(user_id) AS user_id, count(*) - count(amount) AS amount,
           count(*) - count(currency) AS currency, count(*) - count(txn_time) AS txn_time,
           count(*) - count(amount_in_usd) AS amount_in_usd
    FROM converted GROUP BY ingest_date
) UNPIVOT (
    n_null FOR column_name IN (transaction_id, user_id, amount, currency, txn_time, amount_in_usd)
)
WHERE n_null > 0
