SELECT run_date, currency, rate, snapshot_date, (run_date - snapshot_date)::INT AS age_days
FROM (
    SELECT unnest(generate_series(min(fetch_date), max(fetch_date), INTERVAL 1 DAY))::DATE AS run_date
    FROM rate_responses
)
JOIN rate_periods ON run_date BETWEEN snapshot_date AND last_date
