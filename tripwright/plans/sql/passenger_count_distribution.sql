SELECT passenger_count, count(*)::BIGINT AS trips FROM fact GROUP BY passenger_count
