SELECT user_id, count(*) AS n_rows, count(DISTINCT ingest_date) AS n_dates,
       coalesce(sum(amount_in_usd), 0) AS total_usd
FROM converted
WHERE user_id IS NOT NULL AND ingest_date BETWEEN DATE '2024-03-01' AND DATE '2024-03-31'
GROUP BY user_id
