SELECT source_month, source_file, file_row_number, loaded_at, raw_record FROM (
    SELECT substr(t.source_file, 1, 7) AS source_month, t.source_file, t.file_row_number,
        t.delivered_at AS loaded_at, t.record AS raw_record,
        row_number() OVER (PARTITION BY t.source_file, t.file_row_number ORDER BY t.record) AS rn
    FROM trip_files t
    JOIN (SELECT source_file, max(delivered_at) AS latest FROM trip_files GROUP BY source_file) l
      ON t.source_file = l.source_file AND t.delivered_at = l.latest
    WHERE substr(t.source_file, 1, 7) = '2025-03'
) WHERE rn = 1
