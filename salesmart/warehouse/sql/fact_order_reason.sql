SELECT md5(salesorderid::VARCHAR) AS sales_order_reason_id, salesorderid AS nk_sales_order,
       md5(salesreasonid::VARCHAR) AS sales_reason_id, strftime(orderdate, '%Y%m%d')::INT AS order_date,
       r.modifieddate AS modified_date, TIMESTAMP '2025-01-01' AS created_at, TIMESTAMP '2025-01-01' AS updated_at
FROM salesorderheadersalesreason r
JOIN current_headers USING (salesorderid)
WHERE salesreasonid IN (SELECT nk_sales_reason FROM dim_sales_reason) AND orderdate IN (FROM calendar_days)
