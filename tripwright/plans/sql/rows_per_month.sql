SELECT source_month, count(*)::BIGINT AS rows FROM bronze GROUP BY source_month ORDER BY source_month
