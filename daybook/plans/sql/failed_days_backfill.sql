WITH days AS (
    SELECT ingest_date,
           max(if(passed, 'PASS', 'FAIL')) FILTER (sending = 'first') AS first_status,
           max(if(passed, 'PASS', 'FAIL')) FILTER (sending = 'resent') AS resent_status,
           CASE WHEN resent_status = 'PASS' THEN 'resent' WHEN first_status = 'PASS' THEN 'first' END
               AS loaded_from
    FROM sent_verdicts GROUP BY ingest_date
)
SELECT *, (
    SELECT count(*) FROM sent_converted AS t
    WHERE t.ingest_date = days.ingest_date AND sending = loaded_from
) AS rows_stored
FROM days
