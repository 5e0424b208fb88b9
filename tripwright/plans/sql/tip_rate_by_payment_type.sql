SELECT payment_type_id, count(*)::BIGINT AS trips, sum(tip_amount)::DECIMAL(22,2) AS tips, sum(fare_amount)::DECIMAL(22,2) AS fares,
    CASE WHEN sum(fare_amount) > 0 THEN sum(tip_amount)::DOUBLE / sum(fare_amount)::DOUBLE END AS tip_rate
FROM fact GROUP BY payment_type_id
