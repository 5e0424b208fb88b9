SELECT pickup_date_key, count(*)::BIGINT AS trips, coalesce(sum(passenger_count), 0)::BIGINT AS passengers,
    sum(trip_distance_miles)::DECIMAL(22,2) AS distance_miles, sum(total_amount)::DECIMAL(22,2) AS revenue,
    avg(trip_duration_minutes::DOUBLE) AS avg_duration_minutes
FROM fact GROUP BY pickup_date_key
