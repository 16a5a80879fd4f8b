WITH alerts AS (
    SELECT first_line, string_agg(line_text, chr(10) ORDER BY line_no) AS text
    FROM (
        SELECT *, max(line_no) FILTER (
            regexp_matches(line_text, '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d \| ')
        ) OVER (ORDER BY line_no) AS first_line
        FROM alert_log
    )
    WHERE first_line IS NOT NULL
    GROUP BY first_line
), split AS (
    SELECT first_line, text[:19] AS stamp, text[23:] AS message,
           regexp_extract(message, '(?s)^DAG=([^\s\pZ,]+), Task=([^\s\pZ,]+) failed: (.*)',
                          ['dag_id', 'task', 'error_text']) AS parts
    FROM alerts
)
SELECT first_line AS line_no, @time(stamp) AS alert_time, message,
       nullif(parts.dag_id, '') AS dag_id, nullif(parts.task, '') AS task,
       if(parts.task <> '', parts.error_text, NULL) AS error_text
FROM split
