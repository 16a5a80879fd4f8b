WITH days AS (
    SELECT unnest(generate_series(min(ingest_date), max(ingest_date), INTERVAL 1 DAY))::DATE
        AS ingest_date
    FROM load_counts
), volumes AS (
    SELECT dataset, ingest_date, coalesce(rows_in, 0) AS rows_in
    FROM (SELECT unnest(['clickstream', 'transactions']) AS dataset, ingest_date FROM days)
    LEFT JOIN load_counts USING (dataset, ingest_date)
)
SELECT *, CASE WHEN rows_in < baseline / 2 THEN 'low' WHEN rows_in > 1.5 * baseline THEN 'high'
               WHEN baseline IS NOT NULL THEN 'normal' END AS volume_flag
FROM (
    SELECT *, if(count(*) OVER week = 7, quantile_disc(rows_in, 0.5) OVER week, NULL) AS baseline
    FROM volumes
    WINDOW week AS (PARTITION BY dataset ORDER BY ingest_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
)
