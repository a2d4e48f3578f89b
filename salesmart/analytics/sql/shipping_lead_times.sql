SELECT shipmethodid, date_trunc('month', orderdate)::DATE AS month_start, count(*) AS order_count,
       count(lead_days) AS shipped_orders, count(lead_days) FILTER (shipdate::DATE > duedate::DATE) AS late_orders,
       avg(lead_days) AS mean_days,
       list(lead_days ORDER BY lead_days NULLS LAST)[(shipped_orders + 1) // 2] AS median_days,
       list(lead_days ORDER BY lead_days NULLS LAST)[(shipped_orders * 95 + 99) // 100] AS p95_days
FROM (
    SELECT *, if(shipdate::DATE >= orderdate::DATE, shipdate::DATE - orderdate::DATE, NULL)::INT AS lead_days
    FROM current_headers
)
GROUP BY 1, 2
