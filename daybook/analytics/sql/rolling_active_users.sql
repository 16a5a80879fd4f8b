WITH active AS (
    SELECT DISTINCT user_id, click_time::DATE AS day
    FROM click_values WHERE user_id IS NOT NULL AND click_time IS NOT NULL
)
SELECT click_date, count(DISTINCT user_id) FILTER (day = click_date) AS users_1d,
       count(DISTINCT user_id) FILTER (day > click_date - 7) AS users_7d,
       count(DISTINCT user_id) AS users_28d
FROM (SELECT DISTINCT day AS click_date FROM active)
JOIN active ON day BETWEEN click_date - 27 AND click_date
GROUP BY click_date
