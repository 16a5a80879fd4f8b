SELECT dataset, ingest_date, (ingest_date - happened::DATE)::INT AS lag_days, count(*) AS n_rows,
       count(*) / sum(count(*)) OVER (PARTITION BY dataset, ingest_date) AS share
FROM (
    SELECT 'clickstream' AS dataset, ingest_date, click_time AS happened FROM daily_clicks
    UNION ALL
    SELECT 'transactions', ingest_date, txn_time FROM daily_transactions
)
WHERE happened IS NOT NULL
GROUP BY 1, 2, 3
