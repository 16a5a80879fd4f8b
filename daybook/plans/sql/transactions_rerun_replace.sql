SELECT * EXCLUDE (sending) FROM sent_converted
WHERE sending = 'resent' OR ingest_date NOT IN (SELECT ingest_date FROM transactions_resent)
