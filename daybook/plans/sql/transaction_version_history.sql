WITH daily AS (
    SELECT * FROM daily_transactions
    WHERE transaction_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id, ingest_date
        ORDER BY txn_time DESC NULLS LAST, amount DESC NULLS LAST, currency DESC NULLS LAST,
                 user_id DESC NULLS LAST
    ) = 1
), changes AS (
    SELECT * FROM daily
    WINDOW by_date AS (PARTITION BY transaction_id ORDER BY ingest_date)
    QUALIFY row_number() OVER by_date = 1
         OR user_id IS DISTINCT FROM lag(user_id) OVER by_date
         OR amount IS DISTINCT FROM lag(amount) OVER by_date
         OR currency IS DISTINCT FROM lag(currency) OVER by_date
         OR txn_time IS DISTINCT FROM lag(txn_time) OVER by_date
)
SELECT transaction_id, row_number() OVER versions::INT AS version_no, user_id, amount, currency,
       txn_time, ingest_date AS valid_from, lead(ingest_date) OVER versions AS valid_to
FROM changes
WINDOW versions AS (PARTITION BY transaction_id ORDER BY ingest_date)
