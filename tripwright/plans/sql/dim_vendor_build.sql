SELECT code AS vendor_id, name AS vendor_name FROM codes WHERE code_set = 'vendor'
