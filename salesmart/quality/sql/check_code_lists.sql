SELECT table_name, column_name, row_key::BIGINT AS row_id, value AS bad_value
FROM rule_breaks
WHERE is_current AND kind = 'code'
