SELECT table_name, column_name, row_key, value::DECIMAL(19, 4) AS bad_value
FROM rule_breaks
WHERE is_current AND kind IN ('between', 'positive', 'not_negative')
