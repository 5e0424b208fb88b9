SELECT b.source_month, b.n::BIGINT AS bronze_rows, coalesce(s.n, 0)::BIGINT AS silver_rows,
    coalesce(r.n, 0)::BIGINT AS rejected_rows, (coalesce(v.n, 0) - coalesce(s.n, 0))::BIGINT AS duplicates_dropped,
    coalesce(f.n, 0)::BIGINT AS fact_rows,
    b.n = coalesce(s.n, 0) + coalesce(r.n, 0) + (coalesce(v.n, 0) - coalesce(s.n, 0)) AND coalesce(f.n, 0) = coalesce(s.n, 0) AS balanced
FROM (SELECT source_month, count(*) n FROM bronze GROUP BY 1) b
LEFT JOIN (SELECT source_month, count(*) n FROM silver GROUP BY 1) s USING (source_month)
LEFT JOIN (SELECT source_month, count(*) n FROM rejected GROUP BY 1) r USING (source_month)
LEFT JOIN (SELECT source_month, count(*) n FROM staged WHERE dq_issue IS NULL GROUP BY 1) v USING (source_month)
LEFT JOIN (SELECT source_month, count(*) n FROM fact GROUP BY 1) f USING (source_month)
