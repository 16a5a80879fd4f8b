SELECT code AS currency, count(*) AS n_rows, count(DISTINCT spelling) AS n_spellings,
       min(ingest_date) AS first_date, max(ingest_date) AS last_date,
       code IN ('USD', 'EUR', 'GBP', 'INR', 'JPY') AS accepted
FROM (SELECT upper(currency) AS code, currency AS spelling, ingest_date FROM transaction_values)
WHERE code IS NOT NULL
GROUP BY code
