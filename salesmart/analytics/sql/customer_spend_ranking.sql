SELECT customerid, count(*) AS total_orders, coalesce(sum(totaldue), 0) AS total_spent,
       min(orderdate)::DATE AS first_order, max(orderdate)::DATE AS last_order,
       rank() OVER (ORDER BY total_spent DESC) AS customer_rank,
       sum(total_spent) OVER (ORDER BY total_spent DESC) AS cumulative_spent
FROM current_headers
GROUP BY customerid
