SELECT user_id, session_id, page_url, click_time, count(*) AS n_copies,
       count(DISTINCT ingest_date) AS n_deliveries, min(ingest_date) AS first_date,
       max(ingest_date) AS last_date
FROM click_values GROUP BY ALL HAVING count(*) > 1
