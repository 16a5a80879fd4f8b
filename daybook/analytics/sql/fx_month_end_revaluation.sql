SELECT date_trunc('month', ingest_date)::DATE AS month_start, r.currency,
       count(*) AS n_transactions, sum(amount_in_usd) AS booked_usd,
       sum(amount / rate) AS closing_usd, sum(amount / rate - amount_in_usd) AS gain_usd
FROM newest AS t
JOIN rate_periods AS r
  ON upper(t.currency) = r.currency AND last_day(ingest_date) BETWEEN snapshot_date AND last_date
WHERE amount_in_usd IS NOT NULL AND rate <> 0
GROUP BY ALL
