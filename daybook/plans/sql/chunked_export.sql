SELECT dataset, chunk_no, least(50000, n_rows - 50000 * (chunk_no - 1)) AS n_rows
FROM (
    SELECT dataset, n_rows, unnest(generate_series(1, (n_rows + 49999) // 50000)) AS chunk_no
    FROM (SELECT dataset, sum(rows_in)::BIGINT AS n_rows FROM load_counts GROUP BY dataset)
)
