WITH c AS (
    SELECT user_id, @text(session_id) AS session_id, @text(page_url) AS page_url,
           @text(click_time) AS click_time
    FROM clickstream_raw
), t AS (
    SELECT transaction_id, user_id, @amount(amount) AS amount, @text(currency) AS currency,
           @text(txn_time) AS txn_time
    FROM transactions_raw
)
SELECT dataset, column_name, n_rows, n_rows - n_non_null AS n_null, n_non_null,
       n_rows - n_distinct AS n_duplicate_rows
FROM (
    SELECT 'clickstream' AS dataset,
           unnest(['user_id', 'session_id', 'page_url', 'click_time']) AS column_name,
           unnest([count(user_id), count(session_id), count(page_url), count(click_time)])
               AS n_non_null,
           count(*) AS n_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM c)) AS n_distinct
    FROM c
    UNION ALL
    SELECT 'transactions',
           unnest(['transaction_id', 'user_id', 'amount', 'currency', 'txn_time']),
           unnest([
               count(transaction_id), count(user_id), count(amount), count(currency), count(txn_time)
           ]),
           count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM t))
    FROM t
)
