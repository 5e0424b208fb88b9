SELECT source_month, role, encoding, count(*)::BIGINT AS rows FROM (
    SELECT source_month, 'pickup' AS role,
        CASE
            WHEN y_pickup IS NULL THEN 'absent'
            WHEN y_pickup = 'NULL' THEN 'null'
            WHEN y_pickup IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR regexp_full_match(t_pickup, '[0-9]+') THEN
                CASE WHEN abs(TRY_CAST(t_pickup AS DOUBLE)) >= 1e17 THEN 'epoch_ns'
                     WHEN abs(TRY_CAST(t_pickup AS DOUBLE)) >= 1e14 THEN 'epoch_us'
                     WHEN abs(TRY_CAST(t_pickup AS DOUBLE)) >= 1e11 THEN 'epoch_ms'
                     ELSE 'epoch_s' END
            WHEN regexp_full_match(t_pickup, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?')
                 AND TRY_CAST(t_pickup AS TIMESTAMP) IS NOT NULL THEN 'text'
            ELSE 'unparsable'
        END AS encoding
    FROM raw
    UNION ALL
    SELECT source_month, 'dropoff',
        CASE
            WHEN y_dropoff IS NULL THEN 'absent'
            WHEN y_dropoff = 'NULL' THEN 'null'
            WHEN y_dropoff IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR regexp_full_match(t_dropoff, '[0-9]+') THEN
                CASE WHEN abs(TRY_CAST(t_dropoff AS DOUBLE)) >= 1e17 THEN 'epoch_ns'
                     WHEN abs(TRY_CAST(t_dropoff AS DOUBLE)) >= 1e14 THEN 'epoch_us'
                     WHEN abs(TRY_CAST(t_dropoff AS DOUBLE)) >= 1e11 THEN 'epoch_ms'
                     ELSE 'epoch_s' END
            WHEN regexp_full_match(t_dropoff, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?')
                 AND TRY_CAST(t_dropoff AS TIMESTAMP) IS NOT NULL THEN 'text'
            ELSE 'unparsable'
        END
    FROM raw
) GROUP BY ALL
