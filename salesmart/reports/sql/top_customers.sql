SELECT md5(customerid::VARCHAR) AS customer_id, customer_name, count(*) AS total_orders, sum(totaldue) AS total_spent,
       rank() OVER (ORDER BY total_spent DESC NULLS FIRST) AS customer_rank
FROM fact_lines
JOIN customer_names USING (customerid)
GROUP BY 1, 2
ORDER BY customer_rank, customer_id
LIMIT 10
