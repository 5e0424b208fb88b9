SELECT 'silver_trips' AS table_name, 'trip_id' AS column_name, trip_id::VARCHAR AS key_value, count(*)::BIGINT AS occurrences FROM silver WHERE trip_id IS NOT NULL GROUP BY trip_id HAVING count(*) > 1
UNION ALL SELECT 'rejected_trips' AS table_name, 'source_record_id' AS column_name, source_record_id::VARCHAR AS key_value, count(*)::BIGINT AS occurrences FROM rejected WHERE source_record_id IS NOT NULL GROUP BY source_record_id HAVING count(*) > 1
UNION ALL SELECT 'silver_zones' AS table_name, 'location_id' AS column_name, location_id::VARCHAR AS key_value, count(*)::BIGINT AS occurrences FROM silver_zones WHERE location_id IS NOT NULL GROUP BY location_id HAVING count(*) > 1
UNION ALL SELECT 'fact_trips' AS table_name, 'trip_id' AS column_name, trip_id::VARCHAR AS key_value, count(*)::BIGINT AS occurrences FROM fact WHERE trip_id IS NOT NULL GROUP BY trip_id HAVING count(*) > 1
UNION ALL SELECT 'dim_date' AS table_name, 'date_key' AS column_name, date_key::VARCHAR AS key_value, count(*)::BIGINT AS occurrences FROM dim_date WHERE date_key IS NOT NULL GROUP BY date_key HAVING count(*) > 1
UNION ALL SELECT 'dim_time' AS table_name, 'time_key' AS column_name, time_key::VARCHAR AS key_value, count(*)::BIGINT AS occurrences FROM dim_time WHERE time_key IS NOT NULL GROUP BY time_key HAVING count(*) > 1
UNION ALL SELECT 'dim_zone' AS table_name, 'location_id' AS column_name, location_id::VARCHAR AS key_value, count(*)::BIGINT AS occurrences FROM dim_zone WHERE location_id IS NOT NULL GROUP BY location_id HAVING count(*) > 1
UNION ALL SELECT 'dim_vendor' AS table_name, 'vendor_id' AS column_name, vendor_id::VARCHAR AS key_value, count(*)::BIGINT AS occurrences FROM (SELECT code AS vendor_id FROM codes WHERE code_set = 'vendor') WHERE vendor_id IS NOT NULL GROUP BY vendor_id HAVING count(*) > 1
UNION ALL SELECT 'dim_payment_type' AS table_name, 'payment_type_id' AS column_name, payment_type_id::VARCHAR AS key_value, count(*)::BIGINT AS occurrences FROM (SELECT code AS payment_type_id FROM codes WHERE code_set = 'payment_type') WHERE payment_type_id IS NOT NULL GROUP BY payment_type_id HAVING count(*) > 1
UNION ALL SELECT 'dim_rate_code' AS table_name, 'rate_code_id' AS column_name, rate_code_id::VARCHAR AS key_value, count(*)::BIGINT AS occurrences FROM (SELECT code AS rate_code_id FROM codes WHERE code_set = 'rate_code') WHERE rate_code_id IS NOT NULL GROUP BY rate_code_id HAVING count(*) > 1
UNION ALL SELECT 'vendors' AS table_name, 'code' AS column_name, code::VARCHAR AS key_value, count(*)::BIGINT AS occurrences FROM (SELECT code FROM codes WHERE code_set = 'vendor') WHERE code IS NOT NULL GROUP BY code HAVING count(*) > 1
UNION ALL SELECT 'payment_types' AS table_name, 'code' AS column_name, code::VARCHAR AS key_value, count(*)::BIGINT AS occurrences FROM (SELECT code FROM codes WHERE code_set = 'payment_type') WHERE code IS NOT NULL GROUP BY code HAVING count(*) > 1
UNION ALL SELECT 'rate_codes' AS table_name, 'code' AS column_name, code::VARCHAR AS key_value, count(*)::BIGINT AS occurrences FROM (SELECT code FROM codes WHERE code_set = 'rate_code') WHERE code IS NOT NULL GROUP BY code HAVING count(*) > 1
