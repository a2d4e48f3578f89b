SELECT table_name, column_name, row_key FROM rule_breaks WHERE is_current AND kind = 'required'
