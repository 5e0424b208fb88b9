SELECT 'silver_trips' AS target, count(*)::BIGINT AS rows, max(loaded_at) AS mark FROM silver
UNION ALL SELECT 'rejected_trips', count(*)::BIGINT, max(loaded_at) FROM rejected
UNION ALL SELECT 'fact_trips', count(*)::BIGINT, max(loaded_at) FROM fact
