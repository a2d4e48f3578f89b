WITH reasons AS (
    SELECT coalesce(reasontype, 'unknown') AS reason_type, year(orderdate)::INT AS order_year,
           coalesce(totaldue, 0) AS due, count(*) OVER (PARTITION BY salesorderid) AS reasons_of_order,
           row_number() OVER (PARTITION BY salesorderid, reason_type) = 1 AS first_of_type
    FROM salesorderheadersalesreason
    JOIN current_headers USING (salesorderid)
    JOIN lookups ON source_table = 'salesreason' AND lookup_id = salesreasonid
)
SELECT reason_type, order_year, count(*) FILTER (first_of_type) AS order_count,
       sum(due) FILTER (first_of_type) AS revenue, sum(due::DOUBLE / reasons_of_order) AS allocated_revenue
FROM reasons
GROUP BY 1, 2
