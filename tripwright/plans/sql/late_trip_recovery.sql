SELECT trip_id, pickup_month AS source_month, source_month AS file_month, source_file, file_row_number, loaded_at,
    pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id, fare_amount, total_amount
FROM (
    SELECT *, strftime(pickup_datetime, '%Y-%m') AS pickup_month,
        row_number() OVER (PARTITION BY trip_id ORDER BY loaded_at, source_file, file_row_number) AS place
    FROM rejected
    WHERE dq_issue = 'pickup_outside_source_month'
        AND strftime(pickup_datetime, '%Y-%m') >= '2025-01' AND strftime(pickup_datetime, '%Y-%m') < source_month
        AND dropoff_datetime > pickup_datetime AND trip_duration_minutes <= 1440
        AND pickup_location_id BETWEEN 1 AND 265 AND dropoff_location_id BETWEEN 1 AND 265
        AND trip_distance_miles BETWEEN 0 AND 500 AND fare_amount >= 0 AND total_amount >= 0
        AND trip_id NOT IN (SELECT trip_id FROM silver)
)
WHERE place = 1
