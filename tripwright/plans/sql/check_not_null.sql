SELECT 'silver_trips' AS table_name, 'trip_id' AS column_name, count(*) FILTER (WHERE trip_id IS NULL)::BIGINT AS failures FROM silver
UNION ALL SELECT 'silver_trips' AS table_name, 'pickup_datetime' AS column_name, count(*) FILTER (WHERE pickup_datetime IS NULL)::BIGINT AS failures FROM silver
UNION ALL SELECT 'silver_trips' AS table_name, 'dropoff_datetime' AS column_name, count(*) FILTER (WHERE dropoff_datetime IS NULL)::BIGINT AS failures FROM silver
UNION ALL SELECT 'silver_trips' AS table_name, 'pickup_location_id' AS column_name, count(*) FILTER (WHERE pickup_location_id IS NULL)::BIGINT AS failures FROM silver
UNION ALL SELECT 'silver_trips' AS table_name, 'dropoff_location_id' AS column_name, count(*) FILTER (WHERE dropoff_location_id IS NULL)::BIGINT AS failures FROM silver
UNION ALL SELECT 'silver_trips' AS table_name, 'rate_code_id' AS column_name, count(*) FILTER (WHERE rate_code_id IS NULL)::BIGINT AS failures FROM silver
UNION ALL SELECT 'silver_trips' AS table_name, 'total_amount' AS column_name, count(*) FILTER (WHERE total_amount IS NULL)::BIGINT AS failures FROM silver
UNION ALL SELECT 'silver_trips' AS table_name, 'source_month' AS column_name, count(*) FILTER (WHERE source_month IS NULL)::BIGINT AS failures FROM silver
UNION ALL SELECT 'silver_trips' AS table_name, 'loaded_at' AS column_name, count(*) FILTER (WHERE loaded_at IS NULL)::BIGINT AS failures FROM silver
UNION ALL SELECT 'rejected_trips' AS table_name, 'source_record_id' AS column_name, count(*) FILTER (WHERE source_record_id IS NULL)::BIGINT AS failures FROM rejected
UNION ALL SELECT 'rejected_trips' AS table_name, 'dq_issue' AS column_name, count(*) FILTER (WHERE dq_issue IS NULL)::BIGINT AS failures FROM rejected
UNION ALL SELECT 'silver_zones' AS table_name, 'location_id' AS column_name, count(*) FILTER (WHERE location_id IS NULL)::BIGINT AS failures FROM silver_zones
UNION ALL SELECT 'fact_trips' AS table_name, 'trip_id' AS column_name, count(*) FILTER (WHERE trip_id IS NULL)::BIGINT AS failures FROM fact
UNION ALL SELECT 'fact_trips' AS table_name, 'pickup_date_key' AS column_name, count(*) FILTER (WHERE pickup_date_key IS NULL)::BIGINT AS failures FROM fact
UNION ALL SELECT 'fact_trips' AS table_name, 'pickup_time_key' AS column_name, count(*) FILTER (WHERE pickup_time_key IS NULL)::BIGINT AS failures FROM fact
UNION ALL SELECT 'fact_trips' AS table_name, 'dropoff_date_key' AS column_name, count(*) FILTER (WHERE dropoff_date_key IS NULL)::BIGINT AS failures FROM fact
UNION ALL SELECT 'fact_trips' AS table_name, 'dropoff_time_key' AS column_name, count(*) FILTER (WHERE dropoff_time_key IS NULL)::BIGINT AS failures FROM fact
UNION ALL SELECT 'fact_trips' AS table_name, 'pickup_location_id' AS column_name, count(*) FILTER (WHERE pickup_location_id IS NULL)::BIGINT AS failures FROM fact
UNION ALL SELECT 'fact_trips' AS table_name, 'dropoff_location_id' AS column_name, count(*) FILTER (WHERE dropoff_location_id IS NULL)::BIGINT AS failures FROM fact
UNION ALL SELECT 'fact_trips' AS table_name, 'vendor_id' AS column_name, count(*) FILTER (WHERE vendor_id IS NULL)::BIGINT AS failures FROM fact
UNION ALL SELECT 'fact_trips' AS table_name, 'payment_type_id' AS column_name, count(*) FILTER (WHERE payment_type_id IS NULL)::BIGINT AS failures FROM fact
UNION ALL SELECT 'fact_trips' AS table_name, 'rate_code_id' AS column_name, count(*) FILTER (WHERE rate_code_id IS NULL)::BIGINT AS failures FROM fact
UNION ALL SELECT 'fact_trips' AS table_name, 'trip_distance_miles' AS column_name, count(*) FILTER (WHERE trip_distance_miles IS NULL)::BIGINT AS failures FROM fact
UNION ALL SELECT 'fact_trips' AS table_name, 'trip_duration_minutes' AS column_name, count(*) FILTER (WHERE trip_duration_minutes IS NULL)::BIGINT AS failures FROM fact
UNION ALL SELECT 'fact_trips' AS table_name, 'total_amount' AS column_name, count(*) FILTER (WHERE total_amount IS NULL)::BIGINT AS failures FROM fact
UNION ALL SELECT 'dim_date' AS table_name, 'date_key' AS column_name, count(*) FILTER (WHERE date_key IS NULL)::BIGINT AS failures FROM dim_date
UNION ALL SELECT 'dim_time' AS table_name, 'time_key' AS column_name, count(*) FILTER (WHERE time_key IS NULL)::BIGINT AS failures FROM dim_time
UNION ALL SELECT 'dim_zone' AS table_name, 'location_id' AS column_name, count(*) FILTER (WHERE location_id IS NULL)::BIGINT AS failures FROM dim_zone
UNION ALL SELECT 'dim_vendor' AS table_name, 'vendor_id' AS column_name, count(*) FILTER (WHERE vendor_id IS NULL)::BIGINT AS failures FROM (SELECT code AS vendor_id FROM codes WHERE code_set = 'vendor')
UNION ALL SELECT 'dim_payment_type' AS table_name, 'payment_type_id' AS column_name, count(*) FILTER (WHERE payment_type_id IS NULL)::BIGINT AS failures FROM (SELECT code AS payment_type_id FROM codes WHERE code_set = 'payment_type')
UNION ALL SELECT 'dim_rate_code' AS table_name, 'rate_code_id' AS column_name, count(*) FILTER (WHERE rate_code_id IS NULL)::BIGINT AS failures FROM (SELECT code AS rate_code_id FROM codes WHERE code_set = 'rate_code')
UNION ALL SELECT 'vendors' AS table_name, 'code' AS column_name, count(*) FILTER (WHERE code IS NULL)::BIGINT AS failures FROM (SELECT code FROM codes WHERE code_set = 'vendor')
UNION ALL SELECT 'payment_types' AS table_name, 'code' AS column_name, count(*) FILTER (WHERE code IS NULL)::BIGINT AS failures FROM (SELECT code FROM codes WHERE code_set = 'payment_type')
UNION ALL SELECT 'rate_codes' AS table_name, 'code' AS column_name, count(*) FILTER (WHERE code IS NULL)::BIGINT AS failures FROM (SELECT code FROM codes WHERE code_set = 'rate_code')
