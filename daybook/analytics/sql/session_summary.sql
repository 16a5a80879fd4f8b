SELECT session_id, count(*) AS n_clicks, count(DISTINCT user_id) AS n_users,
       count(DISTINCT page) AS n_pages, min(click_time) AS started, max(click_time) AS ended,
       first(page ORDER BY click_time, page) FILTER (click_time IS NOT NULL AND page IS NOT NULL)
           AS entry_page,
       last(page ORDER BY click_time, page) FILTER (click_time IS NOT NULL AND page IS NOT NULL)
           AS exit_page
FROM clicks WHERE session_id IS NOT NULL GROUP BY session_id
