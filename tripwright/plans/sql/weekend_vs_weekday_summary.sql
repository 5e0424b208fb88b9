SELECT f.source_month, d.is_weekend, count(*)::BIGINT AS trips, avg(f.fare_amount::DOUBLE) AS avg_fare,
    avg(f.trip_distance_miles::DOUBLE) AS avg_distance_miles, avg(f.trip_duration_minutes::DOUBLE) AS avg_duration_minutes
FROM fact f JOIN dim_date d ON f.pickup_date_key = d.date_key GROUP BY ALL
