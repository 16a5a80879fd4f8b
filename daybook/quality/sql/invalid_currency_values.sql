SELECT ingest_date, currency, count(*) AS n_rows
FROM (SELECT DISTINCT * FROM checked) WHERE invalid_currency GROUP BY ALL
