SELECT 'silver_trips' AS target, coalesce(max(loaded_at), TIMESTAMP '1900-01-01') AS mark FROM silver
UNION ALL SELECT 'rejected_trips', coalesce(max(loaded_at), TIMESTAMP '1900-01-01') FROM rejected
UNION ALL SELECT 'fact_trips', coalesce(max(loaded_at), TIMESTAMP '1900-01-01') FROM fact
