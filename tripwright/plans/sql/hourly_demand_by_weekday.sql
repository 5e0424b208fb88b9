SELECT d.day_of_week, f.pickup_time_key // 100 AS hour, count(*)::BIGINT AS trips, avg(f.fare_amount::DOUBLE) AS avg_fare
FROM fact f JOIN dim_date d ON f.pickup_date_key = d.date_key GROUP BY ALL
