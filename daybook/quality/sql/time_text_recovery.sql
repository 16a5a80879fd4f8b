WITH lost AS (
    SELECT dataset, time_text, count(*) AS n_rows,
           regexp_replace(time_text, '^(\d\d)/(\d\d)/(\d{4})( \d\d:\d\d:\d\d)\z', '\3-\2-\1\4')
               AS reordered
    FROM (
        SELECT 'clickstream' AS dataset, click_time AS time_text FROM clickstream_raw
        UNION ALL
        SELECT 'transactions', txn_time FROM transactions_raw
    )
    WHERE @text(time_text) IS NOT NULL AND @time(time_text) IS NULL
    GROUP BY dataset, time_text
)
SELECT dataset, time_text,
       CASE WHEN regexp_full_match(time_text, '\d{10}') THEN 'epoch_seconds'
            WHEN regexp_full_match(time_text, '\d{13}') THEN 'epoch_millis'
            WHEN @time(reordered) IS NOT NULL THEN 'day_first'
            ELSE 'unknown' END AS time_form,
       CASE time_form WHEN 'epoch_seconds' THEN make_timestamp(time_text::BIGINT * 1000000)
                      WHEN 'epoch_millis' THEN make_timestamp(time_text::BIGINT * 1000)
                      ELSE @time(reordered) END AS recovered_time,
       n_rows
FROM lost
