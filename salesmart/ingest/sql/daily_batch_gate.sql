WITH slots AS (
    SELECT DISTINCT data_date, unnest(['product', 'salesorderheader', 'salesorderdetail']) AS table_name
    FROM source_rows WHERE data_date IS NOT NULL
), batches AS (
    SELECT table_name, data_date, count(DISTINCT row_key) AS batch_rows,
           count(DISTINCT row_key) FILTER (kind IS NOT NULL) AS bad_rows
    FROM slots
    LEFT JOIN source_rows USING (table_name, data_date)
    LEFT JOIN rule_breaks USING (table_name, data_date, row_key)
    GROUP BY table_name, data_date
)
SELECT table_name, data_date,
       CASE
           WHEN place > min(place) FILTER (bad_rows > 0) OVER (PARTITION BY data_date) THEN 'blocked'
           WHEN batch_rows = 0 THEN 'skipped'
           WHEN bad_rows > 0 THEN 'failed'
           ELSE 'success'
       END AS status,
       batch_rows, bad_rows
FROM batches
JOIN load_order USING (table_name)
