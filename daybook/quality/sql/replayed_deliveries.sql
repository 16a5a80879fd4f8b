SELECT dataset, ingest_date, first_date, count(*) AS n_rows,
       count(*) / sum(count(*)) OVER (PARTITION BY dataset, ingest_date) AS share
FROM (
    SELECT 'clickstream' AS dataset, ingest_date,
           min(ingest_date) OVER (PARTITION BY user_id, session_id, page_url, click_time)
               AS first_date
    FROM daily_clicks
    UNION ALL
    SELECT 'transactions', ingest_date,
           min(ingest_date) OVER (PARTITION BY transaction_id, user_id, amount, currency, txn_time)
    FROM daily_transactions
)
GROUP BY dataset, ingest_date, first_date
QUALIFY first_date < ingest_date
