SELECT ingest_date,
       unnest(['null_values', 'non_positive_amount', 'invalid_currency']) AS rule_name,
       unnest(counts) AS n_rows, n_checked, if(list_sum(counts) > 0, 'failed', 'passed') AS verdict
FROM (
    SELECT ingest_date, count(*) AS n_checked, [
        count(*) FILTER (transaction_id IS NULL OR amount IS NULL OR currency IS NULL),
        count(*) FILTER (amount <= 0),
        count(*) FILTER (regexp_full_match(currency, '[A-Za-z]{3}') IS NOT TRUE)
    ] AS counts
    FROM daily_transactions GROUP BY ingest_date
)
