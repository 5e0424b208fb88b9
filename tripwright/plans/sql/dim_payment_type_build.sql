SELECT code AS payment_type_id, name AS payment_type_name, description AS payment_type_description FROM codes WHERE code_set = 'payment_type'
