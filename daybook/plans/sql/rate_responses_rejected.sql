SELECT response_id, fetch_date, reason, value ->> '$' AS error_type,
       fetch_date IN (SELECT snapshot_date FROM snapshots) AS day_recovered
FROM responses
LEFT JOIN (SELECT * FROM members WHERE name = 'error-type' AND kind = 'VARCHAR') USING (response_id)
WHERE reason IS NOT NULL
