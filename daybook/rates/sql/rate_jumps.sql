SELECT *, rate / previous_rate - 1 AS relative_change
FROM (
    SELECT currency, snapshot_date, rate, lag(snapshot_date) OVER by_date AS previous_date,
           lag(rate) OVER by_date AS previous_rate
    FROM rates WHERE rate > 0
    WINDOW by_date AS (PARTITION BY currency ORDER BY snapshot_date)
)
WHERE abs(rate / previous_rate - 1) > 0.03
