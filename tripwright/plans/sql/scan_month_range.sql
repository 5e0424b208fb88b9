SELECT substr(source_file, 1, 7) AS source_month, source_file, file_row_number, delivered_at, record
FROM trip_files WHERE substr(source_file, 1, 7) BETWEEN '2025-01' AND '2026-08'
