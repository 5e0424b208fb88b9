SELECT source_month, trips, revenue, lag(trips) OVER (ORDER BY source_month) AS prev_trips,
    (trips - lag(trips) OVER (ORDER BY source_month))::DOUBLE / lag(trips) OVER (ORDER BY source_month) AS trips_change
FROM (SELECT source_month, count(*)::BIGINT AS trips, sum(total_amount)::DECIMAL(22,2) AS revenue FROM fact GROUP BY source_month)
