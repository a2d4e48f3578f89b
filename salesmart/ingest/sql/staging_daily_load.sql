WITH staged AS (
    SELECT DISTINCT table_name, row_key, key_value
    FROM source_rows WHERE coalesce(data_date, modified_day) <= DATE '2024-08-31'
), batch AS (
    SELECT * FROM source_rows WHERE coalesce(data_date, modified_day) <= DATE '2024-09-01'
    QUALIFY rank() OVER (PARTITION BY table_name, row_key ORDER BY data_date DESC) = 1
        AND modified_day = DATE '2024-09-01'
), faults AS (
    SELECT table_name, row_key, data_date FROM rule_breaks
    UNION ALL
    SELECT 'employee', businessentityid::VARCHAR, NULL FROM employee
    WHERE birthdate NOT BETWEEN DATE '1930-01-01' AND DATE '2006-09-02'
       OR hiredate NOT BETWEEN DATE '1996-07-01' AND DATE '2024-09-03'
    UNION ALL
    (SELECT table_name, row_key, data_date FROM batch QUALIFY count(*) OVER (PARTITION BY table_name, key_value) > 1)
    UNION ALL
    SELECT l.table_name, row_key, data_date FROM parent_links l
    ANTI JOIN (SELECT table_name, key_value FROM staged UNION SELECT table_name, key_value FROM batch) p
        ON p.table_name = l.parent_table AND p.key_value = l.parent_key
), first_failure AS (
    SELECT min(place) FROM load_order
    JOIN batch b USING (table_name)
    SEMI JOIN faults f
        ON f.table_name = b.table_name AND f.row_key = b.row_key AND f.data_date IS NOT DISTINCT FROM b.data_date
), tallies AS (
    SELECT table_name,
           (SELECT count(*) FROM batch WHERE table_name = o.table_name) AS batch_rows,
           (SELECT count(*) FROM staged WHERE table_name = o.table_name) AS rows_before,
           (SELECT count(*) FROM batch SEMI JOIN staged USING (table_name, key_value)
            WHERE table_name = o.table_name) AS known,
           (SELECT count(*) FROM staged SEMI JOIN batch USING (table_name, key_value)
            WHERE table_name = o.table_name) AS replaced,
           sign(place - (FROM first_failure)) AS past_failure
    FROM load_order o
)
SELECT table_name, DATE '2024-09-01' AS data_date,
       CASE past_failure WHEN 1 THEN 'blocked' WHEN 0 THEN 'failed' ELSE if(batch_rows = 0, 'skipped', 'success') END
           AS status,
       batch_rows, if(status = 'success', batch_rows - known, 0) AS inserted,
       if(status = 'success', known, 0) AS updated,
       rows_before + if(status = 'success', batch_rows - replaced, 0) AS rows_staged
FROM tallies
