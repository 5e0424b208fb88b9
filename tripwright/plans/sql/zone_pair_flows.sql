SELECT pickup_location_id, dropoff_location_id, count(*)::BIGINT AS trips, sum(total_amount)::DECIMAL(22,2) AS revenue,
    avg(trip_distance_miles::DOUBLE) AS avg_distance_miles
FROM fact GROUP BY ALL
