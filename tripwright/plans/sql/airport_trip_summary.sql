SELECT f.source_month, coalesce(z.is_airport, false) AS is_airport_pickup, count(*)::BIGINT AS trips,
    avg(f.fare_amount::DOUBLE) AS avg_fare, sum(f.airport_fee_amount)::DECIMAL(22,2) AS airport_fees,
    sum(f.tolls_amount)::DECIMAL(22,2) AS tolls
FROM fact f LEFT JOIN dim_zone z ON f.pickup_location_id = z.location_id GROUP BY ALL
