SELECT z.line_number, z.location_id,
    CASE WHEN z.location_id IS NULL THEN 'invalid_id' WHEN r.zone_rn = 1 THEN 'kept' ELSE 'duplicate_id' END AS outcome,
    z.placeholder_labels::INTEGER AS placeholder_labels
FROM zones_norm z LEFT JOIN zones_ranked r ON z.line_number = r.line_number
