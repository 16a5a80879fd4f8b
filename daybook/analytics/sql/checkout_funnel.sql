WITH timed AS (SELECT * FROM clicks WHERE session_id IS NOT NULL AND click_time IS NOT NULL),
product AS (
    SELECT session_id, min(click_time) AS reached
    FROM timed WHERE starts_with(page, '/product/') GROUP BY ALL
), cart AS (
    SELECT session_id, min(click_time) AS reached FROM timed JOIN product USING (session_id)
    WHERE page = '/cart' AND click_time >= product.reached GROUP BY ALL
), checkout AS (
    SELECT session_id, min(click_time) AS reached FROM timed JOIN cart USING (session_id)
    WHERE page = '/checkout' AND click_time >= cart.reached GROUP BY ALL
), thanks AS (
    SELECT session_id, min(click_time) AS reached FROM timed JOIN checkout USING (session_id)
    WHERE page = '/thanks' AND click_time >= checkout.reached GROUP BY ALL
)
SELECT start_date, count(*) AS n_sessions, count(product.reached) AS n_product,
       count(cart.reached) AS n_cart, count(checkout.reached) AS n_checkout,
       count(thanks.reached) AS n_thanks
FROM (SELECT session_id, min(click_time)::DATE AS start_date FROM timed GROUP BY ALL)
LEFT JOIN product USING (session_id)
LEFT JOIN cart USING (session_id)
LEFT JOIN checkout USING (session_id)
LEFT JOIN thanks USING (session_id)
GROUP BY start_date
