SELECT (floor(trip_duration_minutes / 5) * 5)::INTEGER AS bucket_start_minutes, count(*)::BIGINT AS trips,
    avg(trip_distance_miles::DOUBLE) AS avg_distance_miles
FROM fact GROUP BY ALL
