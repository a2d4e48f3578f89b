SELECT data_date, coalesce(fault, 'valid') AS outcome, count(*) AS record_count,
       (sum(coalesce(quantity, 1)) FILTER (fault IS NULL))::BIGINT AS total_quantity
FROM conformed_cart_records
GROUP BY 1, 2
