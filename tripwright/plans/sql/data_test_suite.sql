SELECT test_type || '.' || table_name || '.' || column_name AS check_name, table_name, column_name, test_type, failures FROM (
SELECT 'not_null' AS test_type, 'silver_trips' AS table_name, 'trip_id' AS column_name, count(*) FILTER (WHERE trip_id IS NULL)::BIGINT AS failures FROM silver
UNION ALL SELECT 'not_null' AS test_type, 'silver_trips' AS table_name, 'pickup_datetime' AS column_name, count(*) FILTER (WHERE pickup_datetime IS NULL)::BIGINT AS failures FROM silver
UNION ALL SELECT 'not_null' AS test_type, 'silver_trips' AS table_name, 'dropoff_datetime' AS column_name, count(*) FILTER (WHERE dropoff_datetime IS NULL)::BIGINT AS failures FROM silver
UNION ALL SELECT 'not_null' AS test_type, 'silver_trips' AS table_name, 'pickup_location_id' AS column_name, count(*) FILTER (WHERE pickup_location_id IS NULL)::BIGINT AS failures FROM silver
UNION ALL SELECT 'not_null' AS test_type, 'silver_trips' AS table_name, 'dropoff_location_id' AS column_name, count(*) FILTER (WHERE dropoff_location_id IS NULL)::BIGINT AS failures FROM silver
UNION ALL SELECT 'not_null' AS test_type, 'silver_trips' AS table_name, 'rate_code_id' AS column_name, count(*) FILTER (WHERE rate_code_id IS NULL)::BIGINT AS failures FROM silver
UNION ALL SELECT 'not_null' AS test_type, 'silver_trips' AS table_name, 'total_amount' AS column_name, count(*) FILTER (WHERE total_amount IS NULL)::BIGINT AS failures FROM silver
UNION ALL SELECT 'not_null' AS test_type, 'silver_trips' AS table_name, 'source_month' AS column_name, count(*) FILTER (WHERE source_month IS NULL)::BIGINT AS failures FROM silver
UNION ALL SELECT 'not_null' AS test_type, 'silver_trips' AS table_name, 'loaded_at' AS column_name, count(*) FILTER (WHERE loaded_at IS NULL)::BIGINT AS failures FROM silver
UNION ALL SELECT 'not_null' AS test_type, 'rejected_trips' AS table_name, 'source_record_id' AS column_name, count(*) FILTER (WHERE source_record_id IS NULL)::BIGINT AS failures FROM rejected
UNION ALL SELECT 'not_null' AS test_type, 'rejected_trips' AS table_name, 'dq_issue' AS column_name, count(*) FILTER (WHERE dq_issue IS NULL)::BIGINT AS failures FROM rejected
UNION ALL SELECT 'not_null' AS test_type, 'silver_zones' AS table_name, 'location_id' AS column_name, count(*) FILTER (WHERE location_id IS NULL)::BIGINT AS failures FROM silver_zones
UNION ALL SELECT 'not_null' AS test_type, 'fact_trips' AS table_name, 'trip_id' AS column_name, count(*) FILTER (WHERE trip_id IS NULL)::BIGINT AS failures FROM fact
UNION ALL SELECT 'not_null' AS test_type, 'fact_trips' AS table_name, 'pickup_date_key' AS column_name, count(*) FILTER (WHERE pickup_date_key IS NULL)::BIGINT AS failures FROM fact
UNION ALL SELECT 'not_null' AS test_type, 'fact_trips' AS table_name, 'pickup_time_key' AS column_name, count(*) FILTER (WHERE pickup_time_key IS NULL)::BIGINT AS failures FROM fact
UNION ALL SELECT 'not_null' AS test_type, 'fact_trips' AS table_name, 'dropoff_date_key' AS column_name, count(*) FILTER (WHERE dropoff_date_key IS NULL)::BIGINT AS failures FROM fact
UNION ALL SELECT 'not_null' AS test_type, 'fact_trips' AS table_name, 'dropoff_time_key' AS column_name, count(*) FILTER (WHERE dropoff_time_key IS NULL)::BIGINT AS failures FROM fact
UNION ALL SELECT 'not_null' AS test_type, 'fact_trips' AS table_name, 'pickup_location_id' AS column_name, count(*) FILTER (WHERE pickup_location_id IS NULL)::BIGINT AS failures FROM fact
UNION ALL SELECT 'not_null' AS test_type, 'fact_trips' AS table_name, 'dropoff_location_id' AS column_name, count(*) FILTER (WHERE dropoff_location_id IS NULL)::BIGINT AS failures FROM fact
UNION ALL SELECT 'not_null' AS test_type, 'fact_trips' AS table_name, 'vendor_id' AS column_name, count(*) FILTER (WHERE vendor_id IS NULL)::BIGINT AS failures FROM fact
UNION ALL SELECT 'not_null' AS test_type, 'fact_trips' AS table_name, 'payment_type_id' AS column_name, count(*) FILTER (WHERE payment_type_id IS NULL)::BIGINT AS failures FROM fact
UNION ALL SELECT 'not_null' AS test_type, 'fact_trips' AS table_name, 'rate_code_id' AS column_name, count(*) FILTER (WHERE rate_code_id IS NULL)::BIGINT AS failures FROM fact
UNION ALL SELECT 'not_null' AS test_type, 'fact_trips' AS table_name, 'trip_distance_miles' AS column_name, count(*) FILTER (WHERE trip_distance_miles IS NULL)::BIGINT AS failures FROM fact
UNION ALL SELECT 'not_null' AS test_type, 'fact_trips' AS table_name, 'trip_duration_minutes' AS column_name, count(*) FILTER (WHERE trip_duration_minutes IS NULL)::BIGINT AS failures FROM fact
UNION ALL SELECT 'not_null' AS test_type, 'fact_trips' AS table_name, 'total_amount' AS column_name, count(*) FILTER (WHERE total_amount IS NULL)::BIGINT AS failures FROM fact
UNION ALL SELECT 'not_null' AS test_type, 'dim_date' AS table_name, 'date_key' AS column_name, count(*) FILTER (WHERE date_key IS NULL)::BIGINT AS failures FROM dim_date
UNION ALL SELECT 'not_null' AS test_type, 'dim_time' AS table_name, 'time_key' AS column_name, count(*) FILTER (WHERE time_key IS NULL)::BIGINT AS failures FROM dim_time
UNION ALL SELECT 'not_null' AS test_type, 'dim_zone' AS table_name, 'location_id' AS column_name, count(*) FILTER (WHERE location_id IS NULL)::BIGINT AS failures FROM dim_zone
UNION ALL SELECT 'not_null' AS test_type, 'dim_vendor' AS table_name, 'vendor_id' AS column_name, count(*) FILTER (WHERE vendor_id IS NULL)::BIGINT AS failures FROM (SELECT code AS vendor_id FROM codes WHERE code_set = 'vendor')
UNION ALL SELECT 'not_null' AS test_type, 'dim_payment_type' AS table_name, 'payment_type_id' AS column_name, count(*) FILTER (WHERE payment_type_id IS NULL)::BIGINT AS failures FROM (SELECT code AS payment_type_id FROM codes WHERE code_set = 'payment_type')
UNION ALL SELECT 'not_null' AS test_type, 'dim_rate_code' AS table_name, 'rate_code_id' AS column_name, count(*) FILTER (WHERE rate_code_id IS NULL)::BIGINT AS failures FROM (SELECT code AS rate_code_id FROM codes WHERE code_set = 'rate_code')
UNION ALL SELECT 'not_null' AS test_type, 'vendors' AS table_name, 'code' AS column_name, count(*) FILTER (WHERE code IS NULL)::BIGINT AS failures FROM (SELECT code FROM codes WHERE code_set = 'vendor')
UNION ALL SELECT 'not_null' AS test_type, 'payment_types' AS table_name, 'code' AS column_name, count(*) FILTER (WHERE code IS NULL)::BIGINT AS failures FROM (SELECT code FROM codes WHERE code_set = 'payment_type')
UNION ALL SELECT 'not_null' AS test_type, 'rate_codes' AS table_name, 'code' AS column_name, count(*) FILTER (WHERE code IS NULL)::BIGINT AS failures FROM (SELECT code FROM codes WHERE code_set = 'rate_code')
UNION ALL SELECT 'unique', 'silver_trips', 'trip_id', (SELECT count(*) FROM (SELECT trip_id FROM silver WHERE trip_id IS NOT NULL GROUP BY trip_id HAVING count(*) > 1))::BIGINT
UNION ALL SELECT 'unique', 'rejected_trips', 'source_record_id', (SELECT count(*) FROM (SELECT source_record_id FROM rejected WHERE source_record_id IS NOT NULL GROUP BY source_record_id HAVING count(*) > 1))::BIGINT
UNION ALL SELECT 'unique', 'silver_zones', 'location_id', (SELECT count(*) FROM (SELECT location_id FROM silver_zones WHERE location_id IS NOT NULL GROUP BY location_id HAVING count(*) > 1))::BIGINT
UNION ALL SELECT 'unique', 'fact_trips', 'trip_id', (SELECT count(*) FROM (SELECT trip_id FROM fact WHERE trip_id IS NOT NULL GROUP BY trip_id HAVING count(*) > 1))::BIGINT
UNION ALL SELECT 'unique', 'dim_date', 'date_key', (SELECT count(*) FROM (SELECT date_key FROM dim_date WHERE date_key IS NOT NULL GROUP BY date_key HAVING count(*) > 1))::BIGINT
UNION ALL SELECT 'unique', 'dim_time', 'time_key', (SELECT count(*) FROM (SELECT time_key FROM dim_time WHERE time_key IS NOT NULL GROUP BY time_key HAVING count(*) > 1))::BIGINT
UNION ALL SELECT 'unique', 'dim_zone', 'location_id', (SELECT count(*) FROM (SELECT location_id FROM dim_zone WHERE location_id IS NOT NULL GROUP BY location_id HAVING count(*) > 1))::BIGINT
UNION ALL SELECT 'unique', 'dim_vendor', 'vendor_id', (SELECT count(*) FROM (SELECT vendor_id FROM (SELECT code AS vendor_id FROM codes WHERE code_set = 'vendor') WHERE vendor_id IS NOT NULL GROUP BY vendor_id HAVING count(*) > 1))::BIGINT
UNION ALL SELECT 'unique', 'dim_payment_type', 'payment_type_id', (SELECT count(*) FROM (SELECT payment_type_id FROM (SELECT code AS payment_type_id FROM codes WHERE code_set = 'payment_type') WHERE payment_type_id IS NOT NULL GROUP BY payment_type_id HAVING count(*) > 1))::BIGINT
UNION ALL SELECT 'unique', 'dim_rate_code', 'rate_code_id', (SELECT count(*) FROM (SELECT rate_code_id FROM (SELECT code AS rate_code_id FROM codes WHERE code_set = 'rate_code') WHERE rate_code_id IS NOT NULL GROUP BY rate_code_id HAVING count(*) > 1))::BIGINT
UNION ALL SELECT 'unique', 'vendors', 'code', (SELECT count(*) FROM (SELECT code FROM (SELECT code FROM codes WHERE code_set = 'vendor') WHERE code IS NOT NULL GROUP BY code HAVING count(*) > 1))::BIGINT
UNION ALL SELECT 'unique', 'payment_types', 'code', (SELECT count(*) FROM (SELECT code FROM (SELECT code FROM codes WHERE code_set = 'payment_type') WHERE code IS NOT NULL GROUP BY code HAVING count(*) > 1))::BIGINT
UNION ALL SELECT 'unique', 'rate_codes', 'code', (SELECT count(*) FROM (SELECT code FROM (SELECT code FROM codes WHERE code_set = 'rate_code') WHERE code IS NOT NULL GROUP BY code HAVING count(*) > 1))::BIGINT
UNION ALL SELECT 'relationships', 'fact_trips', 'pickup_date_key', count(*)::BIGINT FROM fact WHERE pickup_date_key IS NOT NULL AND pickup_date_key NOT IN (SELECT date_key FROM dim_date)
UNION ALL SELECT 'relationships', 'fact_trips', 'dropoff_date_key', count(*)::BIGINT FROM fact WHERE dropoff_date_key IS NOT NULL AND dropoff_date_key NOT IN (SELECT date_key FROM dim_date)
UNION ALL SELECT 'relationships', 'fact_trips', 'pickup_time_key', count(*)::BIGINT FROM fact WHERE pickup_time_key IS NOT NULL AND pickup_time_key NOT IN (SELECT time_key FROM dim_time)
UNION ALL SELECT 'relationships', 'fact_trips', 'dropoff_time_key', count(*)::BIGINT FROM fact WHERE dropoff_time_key IS NOT NULL AND dropoff_time_key NOT IN (SELECT time_key FROM dim_time)
UNION ALL SELECT 'relationships', 'fact_trips', 'pickup_location_id', count(*)::BIGINT FROM fact WHERE pickup_location_id IS NOT NULL AND pickup_location_id NOT IN (SELECT location_id FROM dim_zone)
UNION ALL SELECT 'relationships', 'fact_trips', 'dropoff_location_id', count(*)::BIGINT FROM fact WHERE dropoff_location_id IS NOT NULL AND dropoff_location_id NOT IN (SELECT location_id FROM dim_zone)
UNION ALL SELECT 'relationships', 'fact_trips', 'vendor_id', count(*)::BIGINT FROM fact WHERE vendor_id IS NOT NULL AND vendor_id NOT IN (SELECT k FROM (SELECT code AS k FROM codes WHERE code_set = 'vendor'))
UNION ALL SELECT 'relationships', 'fact_trips', 'payment_type_id', count(*)::BIGINT FROM fact WHERE payment_type_id IS NOT NULL AND payment_type_id NOT IN (SELECT k FROM (SELECT code AS k FROM codes WHERE code_set = 'payment_type'))
UNION ALL SELECT 'relationships', 'fact_trips', 'rate_code_id', count(*)::BIGINT FROM fact WHERE rate_code_id IS NOT NULL AND rate_code_id NOT IN (SELECT k FROM (SELECT code AS k FROM codes WHERE code_set = 'rate_code'))
UNION ALL SELECT 'accepted_values', 'rejected_trips', 'dq_issue', count(*)::BIGINT FROM rejected WHERE dq_issue IS NOT NULL AND dq_issue NOT IN ('invalid_numeric', 'missing_timestamp', 'pickup_outside_source_month', 'non_positive_duration', 'duration_over_24h', 'invalid_location', 'invalid_distance', 'distance_over_500_miles', 'missing_amount', 'negative_amount')
)
