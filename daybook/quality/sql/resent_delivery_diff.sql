WITH resent AS (SELECT * EXCLUDE (sending) FROM sent_values WHERE sending = 'resent'),
replaced AS (SELECT * FROM transaction_values WHERE ingest_date IN (SELECT ingest_date FROM resent))
SELECT *, 'added' AS change_kind FROM (SELECT * FROM resent EXCEPT SELECT * FROM replaced)
UNION ALL
SELECT *, 'removed' FROM (SELECT * FROM replaced EXCEPT SELECT * FROM resent)
