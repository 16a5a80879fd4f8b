SELECT click_date,
       row_number() OVER (PARTITION BY click_date ORDER BY n_clicks DESC, page)::INT AS rank_no,
       page, n_clicks, n_users
FROM (
    SELECT click_time::DATE AS click_date, page, count(*) AS n_clicks,
           count(DISTINCT user_id) AS n_users
    FROM clicks WHERE page IS NOT NULL AND click_time IS NOT NULL GROUP BY ALL
)
QUALIFY rank_no <= 10
