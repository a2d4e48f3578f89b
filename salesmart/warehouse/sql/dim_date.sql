WITH years AS (
    SELECT DISTINCT year(unnest([orderdate, duedate, shipdate])) AS y FROM salesorderheader
)
SELECT strftime(d, '%Y%m%d')::INT AS date_id, d::DATE AS date_actual, year(d)::INT AS year_actual,
       month(d)::INT AS month_actual
FROM (SELECT unnest(range(make_date(y, 1, 1), make_date(y + 1, 1, 1), INTERVAL 1 DAY)) AS d FROM years)
