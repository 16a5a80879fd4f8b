WITH touches AS (
    SELECT user_id, click_time,
           list_filter(
               string_split(regexp_extract(split_part(page_url, '#', 1), '(?s)\?(.*)', 1), '&'),
               lambda piece: starts_with(piece, 'src=')
           )[1][5:] AS campaign
    FROM clicks
)
SELECT transaction_id, amount_in_usd, campaign, click_time
FROM newest AS t
LEFT JOIN (SELECT * FROM touches WHERE campaign <> '') AS c
  ON t.user_id = c.user_id AND click_time BETWEEN txn_time - INTERVAL 168 HOUR AND txn_time
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY click_time DESC, campaign) = 1
