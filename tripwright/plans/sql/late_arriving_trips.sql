SELECT source_month, strftime(pickup_datetime, '%Y-%m') AS pickup_month, count(*)::BIGINT AS rows,
    min(pickup_datetime) AS earliest_pickup, max(pickup_datetime) AS latest_pickup
FROM staged WHERE dq_issue = 'pickup_outside_source_month' GROUP BY ALL
