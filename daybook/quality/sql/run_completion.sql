WITH entries AS (
    SELECT dataset, validation_status, date_trunc('second', @time(logged_at)) AS logged FROM run_log
), finals AS (
    SELECT logged::DATE AS run_date, dataset,
           if(bool_and(validation_status IN ('success', 'PASS')), 'PASS', 'FAIL') AS status
    FROM (
        SELECT * FROM entries QUALIFY logged = max(logged) OVER (PARTITION BY dataset, logged::DATE)
    )
    GROUP BY ALL
)
SELECT run_date,
       coalesce(max(status) FILTER (dataset = 'clickstream'), 'MISSING') AS clickstream_status,
       coalesce(max(status) FILTER (dataset = 'transactions'), 'MISSING') AS transactions_status,
       clickstream_status = 'PASS' AND transactions_status = 'PASS' AS completed
FROM (
    SELECT unnest(generate_series(min(logged)::DATE, max(logged)::DATE, INTERVAL 1 DAY))::DATE
        AS run_date
    FROM entries
)
LEFT JOIN finals USING (run_date)
GROUP BY run_date
