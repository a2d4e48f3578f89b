SELECT table_name, column_name, row_key, start_value::TIMESTAMP AS start_value, value::TIMESTAMP AS end_value
FROM rule_breaks
WHERE is_current AND kind = 'not_before'
