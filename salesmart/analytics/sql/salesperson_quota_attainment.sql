WITH quotas AS (
    SELECT businessentityid, date_trunc('quarter', quotadate)::DATE AS quarter_start,
           arg_max(salesquota, (quotadate, modifieddate, rowguid)) AS quota
    FROM assignments
    WHERE source_table = 'salespersonquotahistory'
      AND businessentityid IS NOT NULL AND quotadate IS NOT NULL AND salesquota IS NOT NULL
    GROUP BY 1, 2
)
SELECT businessentityid, quarter_start, quota, count(salesorderid) AS order_count,
       coalesce(sum(totaldue), 0) AS total_sales,
       if(quota > 0, 100 * total_sales::DOUBLE / quota::DOUBLE, NULL) AS attainment_pct,
       rank() OVER (PARTITION BY quarter_start ORDER BY total_sales DESC) AS sales_rank
FROM quotas
LEFT JOIN current_headers ON salespersonid = businessentityid AND date_trunc('quarter', orderdate) = quarter_start
GROUP BY 1, 2, 3
