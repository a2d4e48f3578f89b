WITH cohorts AS (
    SELECT customerid, date_trunc('month', min(orderdate))::DATE AS cohort_month,
           count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM current_headers GROUP BY customerid
)
SELECT cohort_month, date_diff('month', cohort_month, orderdate::DATE)::INT AS months_since,
       count(DISTINCT customerid) AS active_customers, cohort_size, active_customers / cohort_size AS retention,
       coalesce(sum(totaldue), 0) AS revenue
FROM current_headers
JOIN cohorts USING (customerid)
GROUP BY cohort_month, months_since, cohort_size
