SELECT * FROM silver_zones
