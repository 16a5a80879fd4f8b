-- Views shared by the statements: the raw tables as the library reads them.
WITH
click_values AS (
    SELECT user_id, @text(session_id) AS session_id, @text(page_url) AS page_url,
           @time(click_time) AS click_time, ingest_date
    FROM clickstream_raw
),
daily_clicks AS (SELECT DISTINCT * FROM click_values),
clicks AS (
    SELECT DISTINCT user_id, session_id, page_url, click_time,
           regexp_extract(page_url, '^[^?#]*') AS page
    FROM click_values
),
moves AS (
    SELECT lag(page) OVER (PARTITION BY session_id ORDER BY click_time, page) AS from_page,
           page AS to_page
    FROM clicks
    WHERE session_id IS NOT NULL AND click_time IS NOT NULL AND page IS NOT NULL
),
visit_clicks AS (
    SELECT *, sum(opens) OVER (PARTITION BY user_id ORDER BY click_time)::BIGINT AS visit_no
    FROM (
        SELECT *, CASE WHEN click_time - INTERVAL 30 MINUTE
                            <= lag(click_time) OVER (PARTITION BY user_id ORDER BY click_time)
                       THEN 0 ELSE 1 END AS opens
        FROM clicks
        WHERE user_id IS NOT NULL AND click_time IS NOT NULL
    )
),

rate_documents AS (
    SELECT *, CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body END AS document
    FROM rate_responses
),
members AS (
    SELECT response_id, m.key AS name, arg_max(m.type, m.id) AS kind,
           arg_max_null(m.value, m.id) AS value
    FROM rate_documents, json_each(document) AS m
    GROUP BY ALL
),
quotes AS (
    SELECT response_id, q.key AS currency, arg_max(q.type, q.id) AS kind,
           TRY_CAST(arg_max_null(q.value, q.id) AS DOUBLE) AS rate
    FROM (SELECT * FROM members WHERE name = 'conversion_rates' AND kind = 'OBJECT') AS listed,
         json_each(listed.value) AS q
    GROUP BY 1, 2
),
responses AS (
    SELECT *, CASE
        WHEN http_status IS NULL OR body IS NULL THEN 'no_response'
        WHEN document IS NULL THEN 'bad_json'
        WHEN http_status <> 200 THEN 'http_error'
        WHEN response_id NOT IN (
            SELECT response_id FROM members WHERE name = 'result' AND value = '"success"'
        ) THEN 'not_success'
        WHEN response_id NOT IN (
            SELECT response_id FROM members WHERE name = 'conversion_rates' AND kind = 'OBJECT'
            EXCEPT
            SELECT response_id FROM quotes WHERE kind NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL')
        ) THEN 'no_rates'
    END AS reason
    FROM rate_documents
),
snapshots AS (
    SELECT fetch_date AS snapshot_date, max(response_id) AS response_id
    FROM responses WHERE reason IS NULL GROUP BY 1
),
rates AS (SELECT snapshot_date, currency, rate FROM snapshots JOIN quotes USING (response_id)),
-- A rate is in force from its snapshot's date until the day before the next snapshot.
rate_periods AS (
    SELECT * FROM rates JOIN (
        SELECT snapshot_date,
               coalesce(lead(snapshot_date) OVER (ORDER BY snapshot_date) - 1, DATE '9999-12-31')
                   AS last_date
        FROM snapshots
    ) USING (snapshot_date)
),

sent_values AS (
    SELECT transaction_id, user_id, @amount(amount) AS amount, @text(currency) AS currency,
           @time(txn_time) AS txn_time, ingest_date, sending
    FROM (
        SELECT *, 'first' AS sending FROM transactions_raw
        UNION ALL
        SELECT *, 'resent' FROM transactions_resent
    )
),
sent_checked AS (
    SELECT t.*, t.amount / nullif(r.rate, 0) AS amount_in_usd,
           transaction_id IS NULL OR user_id IS NULL OR txn_time IS NULL OR amount_in_usd IS NULL
               AS null_values,
           coalesce(amount <= 0, false) AS non_positive_amount,
           coalesce(upper(t.currency) NOT IN ('USD', 'EUR', 'GBP', 'INR', 'JPY'), true)
               AS invalid_currency
    FROM sent_values AS t
    LEFT JOIN rate_periods AS r
      ON upper(t.currency) = r.currency AND t.ingest_date BETWEEN r.snapshot_date AND r.last_date
),
sent_converted AS (
    SELECT DISTINCT transaction_id, user_id, amount, currency, txn_time, amount_in_usd, ingest_date,
           sending
    FROM sent_checked
),
sent_verdicts AS (
    SELECT sending, ingest_date,
           NOT bool_or(null_values OR non_positive_amount OR invalid_currency) AS passed
    FROM sent_checked GROUP BY ALL
),
transaction_values AS (SELECT * EXCLUDE (sending) FROM sent_values WHERE sending = 'first'),
daily_transactions AS (SELECT DISTINCT * FROM transaction_values),
checked AS (SELECT * EXCLUDE (sending) FROM sent_checked WHERE sending = 'first'),
converted AS (SELECT * EXCLUDE (sending) FROM sent_converted WHERE sending = 'first'),
verdicts AS (SELECT ingest_date, passed FROM sent_verdicts WHERE sending = 'first'),
newest AS (
    SELECT * FROM converted
    WHERE transaction_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id
        ORDER BY ingest_date DESC, txn_time DESC NULLS LAST, amount DESC NULLS LAST,
                 currency DESC NULLS LAST, user_id DESC NULLS LAST
    ) = 1
),

load_counts AS (
    SELECT 'clickstream' AS dataset, ingest_date, count(*) AS rows_in,
           count(DISTINCT (user_id, session_id, page_url, click_time, 1)) AS rows_out
    FROM click_values GROUP BY ALL
    UNION ALL
    SELECT 'transactions', ingest_date, count(*),
           count(DISTINCT (transaction_id, user_id, amount, currency, txn_time, 1))
    FROM transaction_values GROUP BY ALL
)
