WITH deliveries AS (
    SELECT 'salesorderheader' AS table_name, salesorderid::VARCHAR AS row_key, data_date, modifieddate
    FROM salesorderheader
    UNION
    SELECT 'salesorderdetail', salesorderid || '-' || salesorderdetailid, data_date, modifieddate FROM salesorderdetail
), loaded AS (
    SELECT *, data_date BETWEEN DATE '2024-09-01' AND DATE '2024-09-03' AS backfilled
    FROM deliveries
    WHERE data_date <= DATE '2024-09-03' OR (data_date <= DATE '2024-09-07' AND modifieddate::DATE = data_date)
)
SELECT table_name, row_key,
       CASE WHEN bool_and(backfilled) THEN 'inserted' WHEN arg_max(backfilled, data_date) THEN 'updated' ELSE 'kept' END
           AS outcome,
       max(data_date) AS data_date, arg_max(modifieddate, data_date) AS modifieddate
FROM loaded
GROUP BY table_name, row_key
HAVING bool_or(backfilled)
