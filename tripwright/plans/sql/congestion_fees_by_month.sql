SELECT f.source_month, z.borough AS pickup_borough, count(*)::BIGINT AS trips,
    sum(f.congestion_surcharge_amount)::DECIMAL(22,2) AS congestion, sum(f.cbd_congestion_fee_amount)::DECIMAL(22,2) AS cbd,
    sum(f.airport_fee_amount)::DECIMAL(22,2) AS airport
FROM fact f LEFT JOIN dim_zone z ON f.pickup_location_id = z.location_id GROUP BY ALL
