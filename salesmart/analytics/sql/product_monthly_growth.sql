SELECT productid, date_trunc('month', orderdate)::DATE AS month_start, count(DISTINCT salesorderid) AS order_count,
       sum(amount) AS revenue, lag(month_start) OVER months AS prev_month,
       100 * (revenue - lag(revenue) OVER months)::DOUBLE / nullif(lag(revenue) OVER months, 0)::DOUBLE AS growth_pct
FROM priced_lines
JOIN current_headers USING (salesorderid)
GROUP BY 1, 2
WINDOW months AS (PARTITION BY productid ORDER BY month_start)
