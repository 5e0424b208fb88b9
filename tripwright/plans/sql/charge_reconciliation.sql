SELECT source_month, vendor_id, count(*)::BIGINT AS trips, count(*) FILTER (d <> 0)::BIGINT AS unbalanced_trips,
    coalesce(sum(d) FILTER (d > 0), 0)::DECIMAL(22,2) AS excess_amount, coalesce(-sum(d) FILTER (d < 0), 0)::DECIMAL(22,2) AS shortfall_amount
FROM (SELECT source_month, vendor_id, total_amount - (fare_amount + extra_amount + mta_tax_amount + tip_amount + tolls_amount
    + improvement_surcharge_amount + congestion_surcharge_amount + airport_fee_amount + cbd_congestion_fee_amount) AS d FROM fact)
GROUP BY source_month, vendor_id
