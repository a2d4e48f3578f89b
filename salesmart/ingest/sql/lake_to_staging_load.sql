SELECT shoppingcartitemid,
       arg_max(shoppingcartid, (data_date, record_id)) AS shoppingcartid,
       coalesce(arg_max(quantity, (data_date, record_id)), 1) AS quantity,
       arg_max(productid, (data_date, record_id)) AS productid,
       coalesce(arg_max(datecreated, (data_date, record_id)), min(data_date) + 1) AS datecreated,
       coalesce(arg_max(modifieddate, (data_date, record_id)), min(data_date) + 1) AS modifieddate,
       (min(data_date) + 1)::TIMESTAMP AS created_at
FROM conformed_cart_records
WHERE fault IS NULL
GROUP BY shoppingcartitemid
