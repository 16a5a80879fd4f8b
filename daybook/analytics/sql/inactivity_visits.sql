SELECT user_id, visit_no, min(click_time) AS started, max(click_time) AS ended,
       count(*) AS n_clicks, count(DISTINCT session_id) AS n_sessions
FROM visit_clicks GROUP BY ALL
