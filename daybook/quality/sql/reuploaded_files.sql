SELECT file_id, dataset, ingest_date, file_name, min(file_id) OVER alike AS first_file_id,
       count(*) OVER alike AS n_uploads
FROM csv_files
WHERE file_text <> ''
WINDOW alike AS (PARTITION BY dataset, file_text)
QUALIFY file_id <> first_file_id
