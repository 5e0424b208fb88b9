SELECT v.trip_id, min(v.source_month) AS source_month, count(*)::BIGINT AS copies,
    min(s.source_record_id) AS kept_source_record_id, min(v.loaded_at) AS first_loaded_at, max(v.loaded_at) AS last_loaded_at
FROM staged v JOIN silver s ON v.trip_id = s.trip_id
WHERE v.dq_issue IS NULL GROUP BY v.trip_id HAVING count(*) >= 2
