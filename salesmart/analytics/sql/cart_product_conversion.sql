WITH carted AS (
    SELECT productid, date_trunc('month', datecreated)::DATE AS month_start, count(DISTINCT shoppingcartid) AS carts,
           sum(quantity)::BIGINT AS units_carted
    FROM lake_to_staging_load GROUP BY 1, 2
)
SELECT *, units_ordered / units_carted AS ordered_per_carted
FROM (
    SELECT *, (
        SELECT coalesce(sum(orderqty), 0)::BIGINT FROM current_lines l JOIN current_headers USING (salesorderid)
        WHERE l.productid = carted.productid AND date_trunc('month', orderdate) = month_start
    ) AS units_ordered
    FROM carted
)
