, days AS (
    SELECT pickup_datetime AS p, dropoff_datetime AS q,
        unnest(generate_series(pickup_datetime::DATE, (dropoff_datetime - INTERVAL 1 MICROSECOND)::DATE, INTERVAL 1 DAY))::DATE AS d
    FROM silver),
moments AS (SELECT DISTINCT d, greatest(p, d::TIMESTAMP) AS t FROM days),
counted AS (SELECT m.d, t, count(*) AS n FROM moments m JOIN days ON m.d = days.d AND p <= t AND t < q GROUP BY m.d, t)
SELECT d AS trip_date, n::BIGINT AS peak_trips, t AS peak_at
FROM counted QUALIFY row_number() OVER (PARTITION BY d ORDER BY n DESC, t) = 1
