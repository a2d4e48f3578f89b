WITH months AS (
    SELECT date_trunc('month', orderdate) AS first_day, count(*) AS total_orders,
           count(DISTINCT customerid) AS customers, coalesce(sum(totaldue), 0) AS revenue
    FROM current_headers GROUP BY 1
)
SELECT year(m.first_day)::INT AS year_actual, month(m.first_day)::INT AS month_actual, m.total_orders, m.customers,
       m.revenue AS total_revenue, m.revenue::DOUBLE / m.total_orders AS avg_order_value,
       sum(m.revenue) OVER (PARTITION BY year_actual ORDER BY m.first_day) AS year_to_date,
       100 * (m.revenue - p.revenue)::DOUBLE / nullif(p.revenue, 0)::DOUBLE AS month_growth_pct,
       100 * (m.revenue - y.revenue)::DOUBLE / nullif(y.revenue, 0)::DOUBLE AS year_growth_pct
FROM months m
LEFT JOIN months p ON p.first_day = m.first_day - INTERVAL 1 MONTH
LEFT JOIN months y ON y.first_day = m.first_day - INTERVAL 1 YEAR
