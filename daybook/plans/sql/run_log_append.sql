SELECT dataset, rows_in, rows_out,
       if(validation_status = 'success', 'PASS', validation_status) AS validation_status,
       @time(logged_at) AS logged_at
FROM run_log
UNION ALL
SELECT dataset, rows_in, rows_out, 'PASS', ingest_date::TIMESTAMP
FROM load_counts WHERE dataset = 'clickstream'
