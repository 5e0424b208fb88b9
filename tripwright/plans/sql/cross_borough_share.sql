SELECT f.source_month, count(*)::BIGINT AS trips,
    count(*) FILTER (WHERE pz.borough IS NOT NULL AND dz.borough IS NOT NULL AND pz.borough <> dz.borough)::BIGINT AS cross_trips,
    (count(*) FILTER (WHERE pz.borough IS NOT NULL AND dz.borough IS NOT NULL AND pz.borough <> dz.borough))::DOUBLE / count(*) AS share
FROM fact f LEFT JOIN dim_zone pz ON f.pickup_location_id = pz.location_id
LEFT JOIN dim_zone dz ON f.dropoff_location_id = dz.location_id GROUP BY ALL
