WITH deliveries AS (
    SELECT table_name, data_date AS delivered, min(data_date) OVER (PARTITION BY table_name, row_key) AS first_delivered
    FROM source_rows
), steps AS (
    SELECT unnest(['salesorderheader', 'salesorderdetail']) AS table_name, DATE '2024-09-01' + n::INT AS data_date
    FROM range(7) t(n)
)
SELECT table_name, data_date, if(count(*) FILTER (delivered = data_date) = 0, 'skipped', 'success') AS status,
       count(*) FILTER (delivered = data_date AND first_delivered = data_date) AS inserted,
       count(*) FILTER (delivered = data_date AND first_delivered < data_date) AS updated,
       count(*) FILTER (delivered = first_delivered AND delivered <= data_date) AS rows_staged
FROM steps
LEFT JOIN deliveries USING (table_name)
GROUP BY table_name, data_date
