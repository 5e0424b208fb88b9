SELECT pickup_date_key, revenue,
    sum(revenue) OVER (PARTITION BY pickup_date_key // 100 ORDER BY pickup_date_key)::DECIMAL(22,2) AS month_to_date
FROM (SELECT pickup_date_key, sum(total_amount)::DECIMAL(22,2) AS revenue FROM fact GROUP BY pickup_date_key)
