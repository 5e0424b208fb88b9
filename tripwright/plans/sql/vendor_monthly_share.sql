SELECT source_month, vendor_id, count(*)::BIGINT AS trips,
    count(*)::DOUBLE / sum(count(*)) OVER (PARTITION BY source_month) AS share
FROM fact GROUP BY source_month, vendor_id
