SELECT ingest_date, array_to_string(
    list_transform(
        [
            user_id::VARCHAR, session_id, page_url,
            replace(strftime(click_time, '%Y-%m-%d %H:%M:%S.%f'), '.000000', '') || '+00:00'
        ],
        lambda field: if(
            regexp_matches(field, '[,"\r\n]'), '"' || replace(field, '"', '""') || '"',
            coalesce(field, '')
        )
    ), ','
) AS csv_record
FROM daily_clicks
