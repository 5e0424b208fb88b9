SELECT pickup_date_key, pickup_location_id, count(*)::BIGINT AS trips,
    dense_rank() OVER (PARTITION BY pickup_date_key ORDER BY count(*) DESC)::INTEGER AS zone_rank
FROM fact GROUP BY pickup_date_key, pickup_location_id
