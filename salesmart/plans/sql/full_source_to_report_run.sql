-- A line is staged only if its header and everything that the two point at are.
SELECT year(orderdate)::INT AS year_actual, month(orderdate)::INT AS month_actual,
       sum(totaldue) AS total_revenue, count(*) AS total_orders,
       total_revenue::DOUBLE / total_orders AS avg_order_value,
       lag(total_revenue) OVER (ORDER BY min(orderdate)) AS prev_month_revenue,
       100 * (total_revenue - prev_month_revenue)::DOUBLE / nullif(prev_month_revenue, 0)::DOUBLE AS revenue_growth_pct
FROM fact_lines
ANTI JOIN quarantined_rows ON table_name = 'salesorderdetail' AND row_key = salesorderid || '-' || salesorderdetailid
GROUP BY 1, 2
