SELECT * FROM newest JOIN (
    SELECT transaction_id, min(ingest_date) AS first_ingest_date FROM transactions_raw GROUP BY ALL
) USING (transaction_id)
