WITH RECURSIVE batch AS (
    SELECT * FROM source_rows WHERE is_current
), links AS (
    SELECT l.table_name, l.row_key, parent_table, p.row_key AS parent_row
    FROM parent_links l
    LEFT JOIN batch p ON p.table_name = l.parent_table AND p.key_value = l.parent_key
    WHERE l.is_current
), refused(table_name, row_key) AS (
    (
        SELECT table_name, row_key FROM rule_breaks WHERE is_current
        UNION SELECT 'employee', businessentityid::VARCHAR FROM check_employee_dates
        UNION (SELECT table_name, row_key FROM batch QUALIFY count(*) OVER (PARTITION BY table_name, key_value) > 1)
        UNION SELECT table_name, row_key FROM links WHERE parent_row IS NULL
    )
    UNION
    SELECT l.table_name, l.row_key
    FROM links l JOIN refused r ON r.table_name = l.parent_table AND r.row_key = l.parent_row
)
SELECT * FROM refused
