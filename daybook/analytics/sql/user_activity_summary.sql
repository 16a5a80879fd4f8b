SELECT user_id, coalesce(n_clicks, 0) AS n_clicks, coalesce(n_sessions, 0) AS n_sessions,
       last_click_time, coalesce(n_transactions, 0) AS n_transactions,
       coalesce(spend_usd, 0) AS spend_usd, last_txn_time
FROM (
    SELECT user_id, count(*) AS n_clicks, count(DISTINCT session_id) AS n_sessions,
           max(click_time) AS last_click_time
    FROM clicks WHERE user_id IS NOT NULL GROUP BY user_id
)
FULL JOIN (
    SELECT user_id, count(*) AS n_transactions, sum(amount_in_usd) AS spend_usd,
           max(txn_time) AS last_txn_time
    FROM newest WHERE user_id IS NOT NULL GROUP BY user_id
) USING (user_id)
