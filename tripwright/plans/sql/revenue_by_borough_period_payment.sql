SELECT z.borough AS pickup_borough, t.day_period, p.name AS payment_type_name, count(*)::BIGINT AS trips,
    sum(f.total_amount)::DECIMAL(22,2) AS revenue
FROM fact f
LEFT JOIN dim_zone z ON f.pickup_location_id = z.location_id
LEFT JOIN dim_time t ON f.pickup_time_key = t.time_key
LEFT JOIN (SELECT code, name FROM codes WHERE code_set = 'payment_type') p ON f.payment_type_id = p.code
GROUP BY ALL
