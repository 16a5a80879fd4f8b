SELECT dataset, column_name, coalesce(value, '(null)') AS token, count(*) AS n_rows
FROM (
    SELECT 'clickstream' AS dataset, unnest(['session_id', 'page_url', 'click_time']) AS column_name,
           unnest([session_id, page_url, click_time]) AS value
    FROM clickstream_raw
    UNION ALL
    SELECT 'transactions', unnest(['amount', 'currency', 'txn_time']),
           unnest([amount, currency, txn_time])
    FROM transactions_raw
)
WHERE @text(value) IS NULL
GROUP BY ALL
