SELECT t.source_file, substr(t.source_file, 1, 7) AS source_month, coalesce(b.n, 0)::BIGINT AS bronze_rows,
    b.min_row, b.max_row, t.first_loaded_at, t.last_delivered_at, t.deliveries
FROM (SELECT source_file, min(delivered_at) AS first_loaded_at, max(delivered_at) AS last_delivered_at,
        count(DISTINCT delivered_at)::BIGINT AS deliveries FROM trip_files GROUP BY source_file) t
LEFT JOIN (SELECT source_file, count(*) n, min(file_row_number) AS min_row, max(file_row_number) AS max_row
        FROM bronze GROUP BY source_file) b USING (source_file)
