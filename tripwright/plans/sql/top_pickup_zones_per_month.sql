SELECT c.source_month, c.zone_rank::INTEGER AS zone_rank, c.pickup_location_id, z.zone_name, c.trips FROM (
    SELECT source_month, pickup_location_id, count(*)::BIGINT AS trips,
        row_number() OVER (PARTITION BY source_month ORDER BY count(*) DESC, pickup_location_id) AS zone_rank
    FROM fact GROUP BY source_month, pickup_location_id
) c LEFT JOIN dim_zone z ON c.pickup_location_id = z.location_id WHERE c.zone_rank <= 10
