WITH versions AS (
    SELECT *, lead(data_date, 1, DATE '9999-12-31') OVER (PARTITION BY salesorderid ORDER BY data_date) AS replaced_on
    FROM (SELECT DISTINCT * FROM salesorderheader)
    QUALIFY shipdate IS NULL AND status NOT IN (4, 6)
)
SELECT snapshot_date, count(salesorderid) AS open_orders, coalesce(sum(totaldue), 0) AS open_value,
       count(*) FILTER (duedate::DATE < snapshot_date) AS overdue_orders
FROM (SELECT unnest(generate_series(DATE '2022-01-01', DATE '2024-12-31', INTERVAL 1 DAY))::DATE AS snapshot_date)
LEFT JOIN versions ON data_date <= snapshot_date AND snapshot_date < replaced_on
GROUP BY snapshot_date
