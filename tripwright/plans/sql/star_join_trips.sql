SELECT f.trip_id,
    pd.date_day AS pickup_date,
    CASE isodow(pd.date_day) WHEN 1 THEN 'Lunes' WHEN 2 THEN 'Martes' WHEN 3 THEN 'Miércoles' WHEN 4 THEN 'Jueves'
        WHEN 5 THEN 'Viernes' WHEN 6 THEN 'Sábado' WHEN 7 THEN 'Domingo' END AS pickup_day_name,
    pt.day_period AS pickup_day_period, pt.is_rush_hour AS pickup_is_rush_hour,
    pz.borough AS pickup_borough, pz.zone_name AS pickup_zone_name,
    dd.date_day AS dropoff_date, dz.borough AS dropoff_borough, dz.zone_name AS dropoff_zone_name,
    v.name AS vendor_name, p.name AS payment_type_name, r.name AS rate_code_name, f.total_amount
FROM fact f
LEFT JOIN dim_date pd ON f.pickup_date_key = pd.date_key
LEFT JOIN dim_time pt ON f.pickup_time_key = pt.time_key
LEFT JOIN dim_zone pz ON f.pickup_location_id = pz.location_id
LEFT JOIN dim_date dd ON f.dropoff_date_key = dd.date_key
LEFT JOIN dim_zone dz ON f.dropoff_location_id = dz.location_id
LEFT JOIN (SELECT code, name FROM codes WHERE code_set = 'vendor') v ON f.vendor_id = v.code
LEFT JOIN (SELECT code, name FROM codes WHERE code_set = 'payment_type') p ON f.payment_type_id = p.code
LEFT JOIN (SELECT code, name FROM codes WHERE code_set = 'rate_code') r ON f.rate_code_id = r.code
