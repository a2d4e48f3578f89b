WITH sold AS (
    SELECT l.*, customerid, orderdate::DATE AS order_day, EXISTS (
        FROM assignments a
        WHERE source_table = 'specialofferproduct' AND a.specialofferid = l.specialofferid AND a.productid = l.productid
    ) AS listed
    FROM priced_lines l
    JOIN current_headers USING (salesorderid)
)
SELECT lookup_id AS specialofferid, count(salesorderid) AS line_count, count(DISTINCT customerid) AS customers,
       coalesce(sum(orderqty * unitprice), 0) AS gross_amount,
       coalesce(sum(orderqty * unitprice - amount), 0) AS discount_amount,
       count(*) FILTER (order_day < startdate::DATE OR order_day > enddate::DATE) AS outside_dates,
       count(*) FILTER (orderqty < minqty OR orderqty > maxqty) AS outside_quantity,
       count(*) FILTER (NOT listed) AS unlisted_product
FROM lookups
LEFT JOIN sold ON sold.specialofferid = lookup_id
WHERE source_table = 'specialoffer'
GROUP BY lookup_id
