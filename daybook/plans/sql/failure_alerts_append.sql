SELECT run_date, task, 'DAG=daily_etl, Task=' || task || ' failed: ' || reason AS message
FROM (
    SELECT ingest_date AS run_date,
           if(snapshot_date IS NULL, 'fetch_currency_api', 'process_transactions') AS task,
           CASE WHEN snapshot_date IS NULL THEN 'no rates' WHEN passed IS NULL THEN 'missing input'
                WHEN NOT passed THEN 'validation' END AS reason
    FROM (SELECT DISTINCT ingest_date FROM load_counts)
    LEFT JOIN verdicts USING (ingest_date)
    LEFT JOIN snapshots ON ingest_date = snapshot_date
)
WHERE reason IS NOT NULL
