SELECT *, amount / nullif(first_rate, 0) AS first_usd, amount / nullif(rate, 0) AS usd
FROM (
    SELECT ingest_date, upper(currency) AS currency, count(*) AS n_rows, sum(amount) AS amount
    FROM daily_transactions WHERE amount IS NOT NULL GROUP BY 1, 2
)
JOIN (
    SELECT fetch_date AS ingest_date, currency,
           max(rate) FILTER (response_id = first_id) AS first_rate,
           max(rate) FILTER (response_id = last_id) AS rate
    FROM (
        SELECT fetch_date, min(response_id) AS first_id, max(response_id) AS last_id
        FROM responses WHERE reason IS NULL GROUP BY 1
    )
    JOIN quotes ON response_id IN (first_id, last_id)
    GROUP BY 1, 2
) USING (ingest_date, currency)
WHERE first_rate IS DISTINCT FROM rate
