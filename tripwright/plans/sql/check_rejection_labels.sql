SELECT dq_issue, count(*)::BIGINT AS rows FROM rejected
WHERE dq_issue NOT IN ('invalid_numeric', 'missing_timestamp', 'pickup_outside_source_month', 'non_positive_duration',
    'duration_over_24h', 'invalid_location', 'invalid_distance', 'distance_over_500_miles', 'missing_amount', 'negative_amount')
GROUP BY dq_issue
