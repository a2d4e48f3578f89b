WITH records AS (
    SELECT *, count(shoppingcartitemid) OVER (PARTITION BY data_date, shoppingcartitemid) AS copies
    FROM conformed_cart_records
), files AS (
    SELECT data_date, count(*) AS batch_rows, count(fault) AS bad_records,
           count(DISTINCT shoppingcartitemid) FILTER (copies > 1) AS repeated_keys,
           if(bad_records + repeated_keys = 0, 'success', 'failed') AS status
    FROM records GROUP BY data_date
), loaded AS (
    SELECT data_date, data_date = min(data_date) OVER (PARTITION BY shoppingcartitemid) AS is_new
    FROM records JOIN files USING (data_date) WHERE status = 'success'
)
SELECT data_date, status, batch_rows, bad_records, repeated_keys,
       count(*) FILTER (is_new) AS inserted, count(*) FILTER (NOT is_new) AS updated,
       (sum(inserted) OVER (ORDER BY data_date))::BIGINT AS rows_staged
FROM files
LEFT JOIN loaded USING (data_date)
GROUP BY 1, 2, 3, 4, 5
