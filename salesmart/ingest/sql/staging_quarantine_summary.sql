WITH batch AS (
    SELECT * FROM source_rows WHERE is_current
), broken(table_name, rule) AS (
    SELECT table_name,
           CASE WHEN kind IN ('required', 'code') THEN kind WHEN kind = 'not_before' THEN 'date_order' ELSE 'range' END
               || ':' || column_name
    FROM rule_breaks WHERE is_current
    UNION ALL
    SELECT 'employee', 'date_window:' || column_name FROM check_employee_dates
    UNION ALL
    (SELECT table_name, 'unique_key' FROM batch QUALIFY count(key_value) OVER (PARTITION BY table_name, key_value) > 1)
    UNION ALL
    SELECT l.table_name, 'foreign_key:' || parent_table
    FROM parent_links l
    ANTI JOIN (SELECT * FROM batch ANTI JOIN quarantined_rows USING (table_name, row_key)) p
        ON p.table_name = l.parent_table AND p.key_value = l.parent_key
    WHERE l.is_current
)
SELECT table_name, rule, count(*) AS row_count FROM broken GROUP BY 1, 2
