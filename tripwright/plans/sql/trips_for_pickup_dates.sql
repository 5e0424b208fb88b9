SELECT * FROM silver
WHERE pickup_datetime >= TIMESTAMP '2025-07-01 00:00:00' AND pickup_datetime < TIMESTAMP '2025-07-08 00:00:00'
