SELECT code_set, code, name, description FROM codes
