SELECT fk_column, key_value, count(*)::BIGINT AS rows FROM (
    SELECT 'pickup_date_key' AS fk_column, pickup_date_key::BIGINT AS key_value FROM fact WHERE pickup_date_key NOT IN (SELECT date_key FROM dim_date)
    UNION ALL SELECT 'dropoff_date_key', dropoff_date_key FROM fact WHERE dropoff_date_key NOT IN (SELECT date_key FROM dim_date)
    UNION ALL SELECT 'pickup_time_key', pickup_time_key FROM fact WHERE pickup_time_key NOT IN (SELECT time_key FROM dim_time)
    UNION ALL SELECT 'dropoff_time_key', dropoff_time_key FROM fact WHERE dropoff_time_key NOT IN (SELECT time_key FROM dim_time)
    UNION ALL SELECT 'pickup_location_id', pickup_location_id FROM fact WHERE pickup_location_id NOT IN (SELECT location_id FROM dim_zone)
    UNION ALL SELECT 'dropoff_location_id', dropoff_location_id FROM fact WHERE dropoff_location_id NOT IN (SELECT location_id FROM dim_zone)
    UNION ALL SELECT 'vendor_id', vendor_id FROM fact WHERE vendor_id NOT IN (SELECT code FROM codes WHERE code_set = 'vendor')
    UNION ALL SELECT 'payment_type_id', payment_type_id FROM fact WHERE payment_type_id NOT IN (SELECT code FROM codes WHERE code_set = 'payment_type')
    UNION ALL SELECT 'rate_code_id', rate_code_id FROM fact WHERE rate_code_id NOT IN (SELECT code FROM codes WHERE code_set = 'rate_code')
) GROUP BY ALL
