WITH weeks AS (
    SELECT DISTINCT user_id, date_trunc('week', happened)::DATE AS week
    FROM (
        SELECT user_id, click_time AS happened FROM click_values
        UNION ALL
        SELECT user_id, txn_time FROM transaction_values
    )
    WHERE user_id IS NOT NULL AND happened IS NOT NULL
), cohorts AS (
    SELECT user_id, min(week) AS cohort_week, count(*) OVER (PARTITION BY min(week)) AS size
    FROM weeks GROUP BY user_id
)
SELECT cohort_week, ((week - cohort_week) // 7)::INT AS week_offset, count(*) AS n_users,
       count(*) / max(size) AS retention
FROM weeks JOIN cohorts USING (user_id)
GROUP BY 1, 2
