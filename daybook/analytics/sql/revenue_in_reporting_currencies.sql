SELECT ingest_date, reporting_currency, n_converted, usd * nullif(rate, 0) AS revenue
FROM (
    SELECT ingest_date, unnest(['USD', 'EUR', 'GBP', 'INR', 'JPY']) AS reporting_currency,
           count(amount_in_usd) AS n_converted, coalesce(sum(amount_in_usd), 0) AS usd
    FROM newest GROUP BY ingest_date
)
LEFT JOIN rate_periods
  ON reporting_currency = currency AND ingest_date BETWEEN snapshot_date AND last_date
