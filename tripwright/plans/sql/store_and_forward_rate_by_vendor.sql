SELECT vendor_id, count(*)::BIGINT AS trips, count(*) FILTER (WHERE is_store_and_forward)::BIGINT AS forwarded,
    count(*) FILTER (WHERE NOT is_store_and_forward)::BIGINT AS direct,
    count(*) FILTER (WHERE is_store_and_forward IS NULL)::BIGINT AS unknown
FROM fact GROUP BY vendor_id
