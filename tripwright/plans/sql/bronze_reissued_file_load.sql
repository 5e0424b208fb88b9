SELECT b.source_month, b.source_file, b.file_row_number, b.loaded_at, b.raw_record
FROM (
    SELECT substr(source_file, 1, 7) AS source_month, source_file, file_row_number, delivered_at AS loaded_at,
        record AS raw_record, row_number() OVER (PARTITION BY source_file, file_row_number ORDER BY delivered_at) AS rn
    FROM trip_files
) b
JOIN (SELECT source_file, min(delivered_at) AS first_delivery FROM trip_files GROUP BY source_file) f
  ON b.source_file = f.source_file
WHERE b.rn = 1 AND b.loaded_at > f.first_delivery
