SELECT source_month, rate_code_id, count(*)::BIGINT AS trips, sum(total_amount)::DECIMAL(22,2) AS revenue FROM fact GROUP BY ALL
