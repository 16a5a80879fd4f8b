SELECT user_id, session_id, page_url, click_time, click_time::DATE AS click_date,
       min(ingest_date) AS first_ingest_date
FROM click_values GROUP BY ALL
