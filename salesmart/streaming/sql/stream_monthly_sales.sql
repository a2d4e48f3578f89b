SELECT year(orderdate)::INT AS year_actual, month(orderdate)::INT AS month_actual, count(*) AS total_orders,
       sum(orderqty)::BIGINT AS total_units, sum(totaldue) AS total_revenue
FROM fact_lines
GROUP BY 1, 2
