SELECT user_id, session_id, page_url, click_time
FROM clicks
WHERE page = '/thanks' AND user_id IS NOT NULL AND click_time IS NOT NULL AND NOT EXISTS (
    SELECT * FROM newest
    WHERE newest.user_id = clicks.user_id
      AND txn_time BETWEEN click_time - INTERVAL 30 MINUTE AND click_time + INTERVAL 30 MINUTE
)
