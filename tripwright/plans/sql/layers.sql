-- The warehouse layers in DuckDB SQL over the landed tables trip_files, zone_csv_lines and
-- trip_codes: an independent statement of what the Spark jobs compute, used as a test oracle.
WITH
bronze AS (
    SELECT substr(source_file, 1, 7) AS source_month, source_file, file_row_number,
           delivered_at AS loaded_at, record AS raw_record
    FROM (
        SELECT *, row_number() OVER (PARTITION BY source_file, file_row_number ORDER BY delivered_at) AS rn
        FROM trip_files
        WHERE substr(source_file, 1, 7) BETWEEN '2025-01' AND '2026-08'
    ) WHERE rn = 1
),
raw AS (
    SELECT source_month, source_file, file_row_number, loaded_at,
        json_extract_string(raw_record, '$."VendorID"') AS t_vendor,
        json_extract_string(raw_record, '$."passenger_count"') AS t_passengers,
        json_extract_string(raw_record, '$."trip_distance"') AS t_distance,
        json_extract_string(raw_record, '$."RatecodeID"') AS t_rate,
        json_extract_string(raw_record, '$."PULocationID"') AS t_pu,
        json_extract_string(raw_record, '$."DOLocationID"') AS t_do,
        json_extract_string(raw_record, '$."payment_type"') AS t_payment,
        json_extract_string(raw_record, '$."fare_amount"') AS t_fare,
        json_extract_string(raw_record, '$."extra"') AS t_extra,
        json_extract_string(raw_record, '$."mta_tax"') AS t_mta,
        json_extract_string(raw_record, '$."tip_amount"') AS t_tip,
        json_extract_string(raw_record, '$."tolls_amount"') AS t_tolls,
        json_extract_string(raw_record, '$."improvement_surcharge"') AS t_improvement,
        json_extract_string(raw_record, '$."total_amount"') AS t_total,
        json_extract_string(raw_record, '$."congestion_surcharge"') AS t_congestion,
        coalesce(json_extract_string(raw_record, '$."Airport_fee"'),
                 json_extract_string(raw_record, '$."airport_fee"')) AS t_airport,
        json_extract_string(raw_record, '$."cbd_congestion_fee"') AS t_cbd,
        json_extract_string(raw_record, '$."store_and_fwd_flag"') AS t_flag,
        json_type(raw_record, '$."tpep_pickup_datetime"') AS y_pickup,
        json_extract_string(raw_record, '$."tpep_pickup_datetime"') AS t_pickup,
        json_type(raw_record, '$."tpep_dropoff_datetime"') AS y_dropoff,
        json_extract_string(raw_record, '$."tpep_dropoff_datetime"') AS t_dropoff
    FROM bronze
),
num AS (
    SELECT *,
        CASE WHEN regexp_full_match(t_vendor, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(TRY_CAST(t_vendor AS DECIMAL(38,0)) AS BIGINT) END AS n_vendor,
        CASE WHEN regexp_full_match(t_passengers, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(TRY_CAST(t_passengers AS DECIMAL(38,0)) AS BIGINT) END AS n_passengers,
        CASE WHEN regexp_full_match(t_distance, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(t_distance AS DECIMAL(12,2)) END AS n_distance,
        CASE WHEN regexp_full_match(t_rate, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(TRY_CAST(t_rate AS DECIMAL(38,0)) AS BIGINT) END AS n_rate,
        CASE WHEN regexp_full_match(t_pu, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(TRY_CAST(t_pu AS DECIMAL(38,0)) AS BIGINT) END AS n_pu,
        CASE WHEN regexp_full_match(t_do, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(TRY_CAST(t_do AS DECIMAL(38,0)) AS BIGINT) END AS n_do,
        CASE WHEN regexp_full_match(t_payment, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(TRY_CAST(t_payment AS DECIMAL(38,0)) AS BIGINT) END AS n_payment,
        CASE WHEN regexp_full_match(t_fare, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(t_fare AS DECIMAL(12,2)) END AS n_fare,
        CASE WHEN regexp_full_match(t_extra, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(t_extra AS DECIMAL(12,2)) END AS n_extra,
        CASE WHEN regexp_full_match(t_mta, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(t_mta AS DECIMAL(12,2)) END AS n_mta,
        CASE WHEN regexp_full_match(t_tip, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(t_tip AS DECIMAL(12,2)) END AS n_tip,
        CASE WHEN regexp_full_match(t_tolls, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(t_tolls AS DECIMAL(12,2)) END AS n_tolls,
        CASE WHEN regexp_full_match(t_improvement, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(t_improvement AS DECIMAL(12,2)) END AS n_improvement,
        CASE WHEN regexp_full_match(t_total, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(t_total AS DECIMAL(12,2)) END AS n_total,
        CASE WHEN regexp_full_match(t_congestion, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(t_congestion AS DECIMAL(12,2)) END AS n_congestion,
        CASE WHEN regexp_full_match(t_airport, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(t_airport AS DECIMAL(12,2)) END AS n_airport,
        CASE WHEN regexp_full_match(t_cbd, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(t_cbd AS DECIMAL(12,2)) END AS n_cbd
    FROM raw
),
epochs AS (
    SELECT *,
        CASE
            WHEN regexp_full_match(t_pickup, '[0-9]+') OR y_pickup IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN
                CASE
                    WHEN abs(round(TRY_CAST(t_pickup AS DOUBLE))) >= 1e17 THEN TRY_CAST(t_pickup AS HUGEINT) // 1000
                    WHEN abs(round(TRY_CAST(t_pickup AS DOUBLE))) >= 1e14 THEN TRY_CAST(t_pickup AS HUGEINT)
                    WHEN abs(round(TRY_CAST(t_pickup AS DOUBLE))) >= 1e11 THEN TRY_CAST(t_pickup AS HUGEINT) * 1000
                    ELSE TRY_CAST(t_pickup AS HUGEINT) * 1000000
                END
            WHEN regexp_full_match(t_pickup, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?')
                THEN epoch_us(TRY_CAST(t_pickup AS TIMESTAMP))
        END AS us_pickup,
        CASE
            WHEN regexp_full_match(t_dropoff, '[0-9]+') OR y_dropoff IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN
                CASE
                    WHEN abs(round(TRY_CAST(t_dropoff AS DOUBLE))) >= 1e17 THEN TRY_CAST(t_dropoff AS HUGEINT) // 1000
                    WHEN abs(round(TRY_CAST(t_dropoff AS DOUBLE))) >= 1e14 THEN TRY_CAST(t_dropoff AS HUGEINT)
                    WHEN abs(round(TRY_CAST(t_dropoff AS DOUBLE))) >= 1e11 THEN TRY_CAST(t_dropoff AS HUGEINT) * 1000
                    ELSE TRY_CAST(t_dropoff AS HUGEINT) * 1000000
                END
            WHEN regexp_full_match(t_dropoff, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?')
                THEN epoch_us(TRY_CAST(t_dropoff AS TIMESTAMP))
        END AS us_dropoff
    FROM num
),
typed AS (
    SELECT
        n_vendor AS vendor_id,
        CASE WHEN us_pickup BETWEEN -62135596800000000 AND 253402300799999999 THEN us_pickup END AS pickup_us,
        CASE WHEN us_dropoff BETWEEN -62135596800000000 AND 253402300799999999 THEN us_dropoff END AS dropoff_us,
        nullif(n_passengers, 0) AS passenger_count,
        n_distance AS trip_distance_miles,
        coalesce(n_rate, 99) AS rate_code_id,
        CASE upper(trim(t_flag, ' ')) WHEN 'Y' THEN true WHEN 'N' THEN false END AS is_store_and_forward,
        n_pu AS pickup_location_id,
        n_do AS dropoff_location_id,
        n_payment AS payment_type_id,
        n_fare AS fare_amount,
        coalesce(n_extra, 0)::DECIMAL(12,2) AS extra_amount,
        coalesce(n_mta, 0)::DECIMAL(12,2) AS mta_tax_amount,
        coalesce(n_tip, 0)::DECIMAL(12,2) AS tip_amount,
        coalesce(n_tolls, 0)::DECIMAL(12,2) AS tolls_amount,
        coalesce(n_improvement, 0)::DECIMAL(12,2) AS improvement_surcharge_amount,
        n_total AS total_amount,
        coalesce(n_congestion, 0)::DECIMAL(12,2) AS congestion_surcharge_amount,
        coalesce(n_airport, 0)::DECIMAL(12,2) AS airport_fee_amount,
        coalesce(n_cbd, 0)::DECIMAL(12,2) AS cbd_congestion_fee_amount,
        (t_vendor IS NOT NULL AND n_vendor IS NULL) OR (t_passengers IS NOT NULL AND n_passengers IS NULL)
          OR (t_distance IS NOT NULL AND n_distance IS NULL) OR (t_rate IS NOT NULL AND n_rate IS NULL)
          OR (t_pu IS NOT NULL AND n_pu IS NULL) OR (t_do IS NOT NULL AND n_do IS NULL)
          OR (t_payment IS NOT NULL AND n_payment IS NULL) OR (t_fare IS NOT NULL AND n_fare IS NULL)
          OR (t_extra IS NOT NULL AND n_extra IS NULL) OR (t_mta IS NOT NULL AND n_mta IS NULL)
          OR (t_tip IS NOT NULL AND n_tip IS NULL) OR (t_tolls IS NOT NULL AND n_tolls IS NULL)
          OR (t_improvement IS NOT NULL AND n_improvement IS NULL) OR (t_total IS NOT NULL AND n_total IS NULL)
          OR (t_congestion IS NOT NULL AND n_congestion IS NULL) OR (t_airport IS NOT NULL AND n_airport IS NULL)
          OR (t_cbd IS NOT NULL AND n_cbd IS NULL) AS has_invalid_numeric,
        source_month, source_file, file_row_number, loaded_at
    FROM epochs
),
timed AS (
    SELECT *,
        make_timestamp(pickup_us::BIGINT) AS pickup_datetime,
        make_timestamp(dropoff_us::BIGINT) AS dropoff_datetime,
        round(((dropoff_us - (dropoff_us % 1000000 + 1000000) % 1000000)
             - (pickup_us - (pickup_us % 1000000 + 1000000) % 1000000)) / 60000000.0, 6)::DECIMAL(18,6) AS trip_duration_minutes
    FROM typed
),
staged AS (
    SELECT
        md5(concat_ws('|',
            coalesce(vendor_id::VARCHAR, '<null>'), coalesce(pickup_us::BIGINT::VARCHAR, '<null>'),
            coalesce(dropoff_us::BIGINT::VARCHAR, '<null>'), coalesce(passenger_count::VARCHAR, '<null>'),
            coalesce(trip_distance_miles::VARCHAR, '<null>'), coalesce(rate_code_id::VARCHAR, '<null>'),
            coalesce(pickup_location_id::VARCHAR, '<null>'), coalesce(dropoff_location_id::VARCHAR, '<null>'),
            coalesce(payment_type_id::VARCHAR, '<null>'), coalesce(fare_amount::VARCHAR, '<null>'),
            coalesce(extra_amount::VARCHAR, '<null>'), coalesce(mta_tax_amount::VARCHAR, '<null>'),
            coalesce(tip_amount::VARCHAR, '<null>'), coalesce(tolls_amount::VARCHAR, '<null>'),
            coalesce(improvement_surcharge_amount::VARCHAR, '<null>'), coalesce(total_amount::VARCHAR, '<null>'),
            coalesce(congestion_surcharge_amount::VARCHAR, '<null>'), coalesce(airport_fee_amount::VARCHAR, '<null>'),
            coalesce(cbd_congestion_fee_amount::VARCHAR, '<null>'), coalesce(is_store_and_forward::VARCHAR, '<null>')
        )) AS trip_id,
        md5(concat_ws('|', source_file, file_row_number::VARCHAR)) AS source_record_id,
        vendor_id, pickup_datetime, dropoff_datetime, passenger_count, trip_distance_miles, rate_code_id,
        is_store_and_forward, pickup_location_id, dropoff_location_id, payment_type_id, fare_amount,
        extra_amount, mta_tax_amount, tip_amount, tolls_amount, improvement_surcharge_amount, total_amount,
        congestion_surcharge_amount, airport_fee_amount, cbd_congestion_fee_amount, trip_duration_minutes,
        has_invalid_numeric, source_month, source_file, file_row_number, loaded_at,
        CASE
            WHEN has_invalid_numeric THEN 'invalid_numeric'
            WHEN pickup_datetime IS NULL OR dropoff_datetime IS NULL THEN 'missing_timestamp'
            WHEN strftime(pickup_datetime, '%Y-%m') <> source_month THEN 'pickup_outside_source_month'
            WHEN dropoff_datetime <= pickup_datetime THEN 'non_positive_duration'
            WHEN trip_duration_minutes > 1440 THEN 'duration_over_24h'
            WHEN pickup_location_id IS NULL OR pickup_location_id NOT BETWEEN 1 AND 265
              OR dropoff_location_id IS NULL OR dropoff_location_id NOT BETWEEN 1 AND 265 THEN 'invalid_location'
            WHEN trip_distance_miles IS NULL OR trip_distance_miles < 0 THEN 'invalid_distance'
            WHEN trip_distance_miles > 500 THEN 'distance_over_500_miles'
            WHEN fare_amount IS NULL OR total_amount IS NULL THEN 'missing_amount'
            WHEN fare_amount < 0 OR total_amount < 0 THEN 'negative_amount'
        END AS dq_issue
    FROM timed
),
silver AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY loaded_at, source_file, file_row_number) AS rn
        FROM staged WHERE dq_issue IS NULL
    ) WHERE rn = 1
),
rejected AS (
    SELECT * FROM staged WHERE dq_issue IS NOT NULL
),
zone_lines AS (
    SELECT line_number, source_file, fetched_at AS loaded_at,
           regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1) AS f
    FROM zone_csv_lines
    WHERE fetched_at = (SELECT max(fetched_at) FROM zone_csv_lines) AND line_number > 1
),
bronze_zones AS (
    SELECT line_number, source_file, loaded_at,
        CASE WHEN f[1] LIKE '"%"' AND length(f[1]) >= 2 THEN replace(f[1][2:-2], '""', '"') WHEN f[1] = '' THEN NULL ELSE f[1] END AS location_id,
        CASE WHEN f[2] LIKE '"%"' AND length(f[2]) >= 2 THEN replace(f[2][2:-2], '""', '"') WHEN f[2] = '' THEN NULL ELSE f[2] END AS borough,
        CASE WHEN f[3] LIKE '"%"' AND length(f[3]) >= 2 THEN replace(f[3][2:-2], '""', '"') WHEN f[3] = '' THEN NULL ELSE f[3] END AS zone,
        CASE WHEN f[4] LIKE '"%"' AND length(f[4]) >= 2 THEN replace(f[4][2:-2], '""', '"') WHEN f[4] = '' THEN NULL ELSE f[4] END AS service_zone
    FROM zone_lines
),
zones_norm AS (
    SELECT line_number,
        TRY_CAST(TRY_CAST(trim(location_id, ' ') AS DECIMAL(38,0)) AS BIGINT) AS location_id,
        CASE WHEN trim(borough, ' ') IS NULL OR trim(borough, ' ') IN ('N/A', 'Unknown') THEN 'Unknown' ELSE trim(borough, ' ') END AS borough,
        CASE WHEN trim(zone, ' ') IS NULL OR trim(zone, ' ') IN ('N/A', 'Unknown') THEN 'Unknown' ELSE trim(zone, ' ') END AS zone_name,
        CASE WHEN trim(service_zone, ' ') IS NULL OR trim(service_zone, ' ') IN ('N/A', 'Unknown') THEN 'Unknown' ELSE trim(service_zone, ' ') END AS service_zone,
        (CASE WHEN trim(borough, ' ') IS NULL OR trim(borough, ' ') IN ('N/A', 'Unknown') THEN 1 ELSE 0 END
         + CASE WHEN trim(zone, ' ') IS NULL OR trim(zone, ' ') IN ('N/A', 'Unknown') THEN 1 ELSE 0 END
         + CASE WHEN trim(service_zone, ' ') IS NULL OR trim(service_zone, ' ') IN ('N/A', 'Unknown') THEN 1 ELSE 0 END) AS placeholder_labels,
        source_file, loaded_at
    FROM bronze_zones
),
zones_ranked AS (
    SELECT *, row_number() OVER (PARTITION BY location_id ORDER BY borough, zone_name, service_zone, line_number) AS zone_rn
    FROM zones_norm WHERE location_id IS NOT NULL
),
silver_zones AS (
    SELECT location_id, borough, zone_name, service_zone, source_file, loaded_at FROM zones_ranked WHERE zone_rn = 1
),
dim_zone AS (
    SELECT location_id, borough, zone_name, service_zone, location_id IN (1, 132, 138) AS is_airport FROM silver_zones
),
dim_time AS (
    SELECT (m // 60) * 100 + m % 60 AS time_key, m // 60 AS hour, m % 60 AS minute,
        CASE WHEN m // 60 <= 5 THEN 'Madrugada' WHEN m // 60 <= 11 THEN 'Mañana' WHEN m // 60 <= 17 THEN 'Tarde' ELSE 'Noche' END AS day_period,
        (m // 60) IN (7, 8, 9, 16, 17, 18, 19) AS is_rush_hour
    FROM range(1440) t(m)
),
dim_date AS (
    SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, d::DATE AS date_day, isodow(d) AS day_of_week,
        isodow(d) IN (6, 7) AS is_weekend
    FROM range(DATE '2025-01-01', DATE '2027-01-01', INTERVAL 1 DAY) t(d)
),
codes AS (SELECT * FROM trip_codes),
fact AS (
    SELECT s.trip_id,
        CAST(strftime(s.pickup_datetime, '%Y%m%d') AS INTEGER) AS pickup_date_key,
        hour(s.pickup_datetime) * 100 + minute(s.pickup_datetime) AS pickup_time_key,
        CAST(strftime(s.dropoff_datetime, '%Y%m%d') AS INTEGER) AS dropoff_date_key,
        hour(s.dropoff_datetime) * 100 + minute(s.dropoff_datetime) AS dropoff_time_key,
        s.pickup_location_id, s.dropoff_location_id,
        coalesce(v.code, -1) AS vendor_id, coalesce(p.code, -1) AS payment_type_id, coalesce(r.code, -1) AS rate_code_id,
        s.pickup_datetime, s.dropoff_datetime, s.is_store_and_forward, s.passenger_count, s.trip_distance_miles,
        s.trip_duration_minutes, s.fare_amount, s.extra_amount, s.mta_tax_amount, s.tip_amount, s.tolls_amount,
        s.improvement_surcharge_amount, s.congestion_surcharge_amount, s.airport_fee_amount,
        s.cbd_congestion_fee_amount, s.total_amount, s.source_month, s.source_file, s.loaded_at
    FROM silver s
    LEFT JOIN (SELECT code FROM codes WHERE code_set = 'vendor') v ON s.vendor_id = v.code
    LEFT JOIN (SELECT code FROM codes WHERE code_set = 'payment_type') p ON s.payment_type_id = p.code
    LEFT JOIN (SELECT code FROM codes WHERE code_set = 'rate_code') r ON s.rate_code_id = r.code
)
