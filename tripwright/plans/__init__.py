"""The trip warehouse, composed from the operators: Bronze, Silver, Gold, data tests and reports."""
