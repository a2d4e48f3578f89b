SELECT md5(productid::VARCHAR) AS product_id, name AS product_name, sum(orderqty)::BIGINT AS total_units_sold,
       sum(totaldue) AS total_revenue,
       rank() OVER (ORDER BY total_revenue DESC NULLS FIRST) AS revenue_rank,
       rank() OVER (ORDER BY total_units_sold DESC NULLS FIRST) AS sales_rank
FROM fact_lines
JOIN current_products USING (productid)
GROUP BY 1, 2
ORDER BY revenue_rank, product_id
LIMIT 10
