SELECT code AS rate_code_id, name AS rate_code_name, description AS rate_code_description FROM codes WHERE code_set = 'rate_code'
