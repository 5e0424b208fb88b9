SELECT source_month, k AS field_key, count(*)::BIGINT AS rows
FROM (SELECT source_month, unnest(list_distinct(json_keys(raw_record))) AS k FROM bronze) GROUP BY ALL
