WITH heads AS (
    SELECT response_id, name, if(kind = 'VARCHAR', value ->> '$', NULL) AS text,
           if(kind IN ('BIGINT', 'UBIGINT', 'DOUBLE'), TRY_CAST(value AS DOUBLE), NULL) AS number,
           if(number = floor(number), make_timestamp(number::BIGINT * 1000000), NULL) AS instant
    FROM members
)
SELECT snapshot_date AS fetch_date, max(text) FILTER (name = 'base_code') AS base_code,
       max(instant) FILTER (name = 'time_last_update_unix') AS last_update,
       max(instant) FILTER (name = 'time_next_update_unix') AS next_update,
       (SELECT count(*) FROM rates WHERE rates.snapshot_date = s.snapshot_date) AS n_codes
FROM snapshots AS s JOIN heads USING (response_id)
GROUP BY s.snapshot_date
