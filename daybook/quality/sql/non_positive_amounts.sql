SELECT *, count(*) OVER (PARTITION BY ingest_date) AS n_in_delivery
FROM daily_transactions WHERE amount <= 0
