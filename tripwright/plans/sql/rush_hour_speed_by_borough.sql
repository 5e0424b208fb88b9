SELECT z.borough AS pickup_borough, t.is_rush_hour, count(*)::BIGINT AS trips,
    sum(f.trip_distance_miles)::DOUBLE / (sum(f.trip_duration_minutes)::DOUBLE / 60.0) AS avg_speed_mph
FROM fact f LEFT JOIN dim_zone z ON f.pickup_location_id = z.location_id
LEFT JOIN dim_time t ON f.pickup_time_key = t.time_key
WHERE f.trip_duration_minutes > 0 AND f.trip_distance_miles > 0 GROUP BY ALL
