SELECT dataset, ingest_date, rows_in, rows_in - n_spellings AS exact_repeats,
       n_spellings - rows_out AS respelled_repeats, rows_out, rows_in = rows_out AS counts_equal
FROM load_counts JOIN (
    SELECT 'clickstream' AS dataset, ingest_date, count(*) AS n_spellings
    FROM (SELECT DISTINCT * FROM clickstream_raw) GROUP BY ALL
    UNION ALL
    SELECT 'transactions', ingest_date, count(*)
    FROM (SELECT DISTINCT * FROM transactions_raw) GROUP BY ALL
) USING (dataset, ingest_date)
