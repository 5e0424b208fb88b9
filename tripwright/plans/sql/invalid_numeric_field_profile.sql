SELECT source_month, field_key, count(*)::BIGINT AS bad_rows FROM (
    SELECT source_month, 'VendorID' AS field_key FROM num WHERE t_vendor IS NOT NULL AND n_vendor IS NULL
    UNION ALL
    SELECT source_month, 'passenger_count' AS field_key FROM num WHERE t_passengers IS NOT NULL AND n_passengers IS NULL
    UNION ALL
    SELECT source_month, 'trip_distance' AS field_key FROM num WHERE t_distance IS NOT NULL AND n_distance IS NULL
    UNION ALL
    SELECT source_month, 'RatecodeID' AS field_key FROM num WHERE t_rate IS NOT NULL AND n_rate IS NULL
    UNION ALL
    SELECT source_month, 'PULocationID' AS field_key FROM num WHERE t_pu IS NOT NULL AND n_pu IS NULL
    UNION ALL
    SELECT source_month, 'DOLocationID' AS field_key FROM num WHERE t_do IS NOT NULL AND n_do IS NULL
    UNION ALL
    SELECT source_month, 'payment_type' AS field_key FROM num WHERE t_payment IS NOT NULL AND n_payment IS NULL
    UNION ALL
    SELECT source_month, 'fare_amount' AS field_key FROM num WHERE t_fare IS NOT NULL AND n_fare IS NULL
    UNION ALL
    SELECT source_month, 'extra' AS field_key FROM num WHERE t_extra IS NOT NULL AND n_extra IS NULL
    UNION ALL
    SELECT source_month, 'mta_tax' AS field_key FROM num WHERE t_mta IS NOT NULL AND n_mta IS NULL
    UNION ALL
    SELECT source_month, 'tip_amount' AS field_key FROM num WHERE t_tip IS NOT NULL AND n_tip IS NULL
    UNION ALL
    SELECT source_month, 'tolls_amount' AS field_key FROM num WHERE t_tolls IS NOT NULL AND n_tolls IS NULL
    UNION ALL
    SELECT source_month, 'improvement_surcharge' AS field_key FROM num WHERE t_improvement IS NOT NULL AND n_improvement IS NULL
    UNION ALL
    SELECT source_month, 'total_amount' AS field_key FROM num WHERE t_total IS NOT NULL AND n_total IS NULL
    UNION ALL
    SELECT source_month, 'congestion_surcharge' AS field_key FROM num WHERE t_congestion IS NOT NULL AND n_congestion IS NULL
    UNION ALL
    SELECT source_month, 'airport_fee' AS field_key FROM num WHERE t_airport IS NOT NULL AND n_airport IS NULL
    UNION ALL
    SELECT source_month, 'cbd_congestion_fee' AS field_key FROM num WHERE t_cbd IS NOT NULL AND n_cbd IS NULL
) GROUP BY ALL
