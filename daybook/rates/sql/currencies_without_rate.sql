SELECT ingest_date, code AS currency, count(*) AS n_rows,
       row_number() OVER (PARTITION BY ingest_date ORDER BY code)::INT AS sort_no
FROM (SELECT ingest_date, upper(currency) AS code FROM transaction_values WHERE currency IS NOT NULL)
ANTI JOIN rate_periods AS r ON code = r.currency AND ingest_date BETWEEN snapshot_date AND last_date
GROUP BY ingest_date, code
