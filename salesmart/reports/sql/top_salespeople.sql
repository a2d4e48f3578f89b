-- The mean is rounded in whole ten-thousandths, because DuckDB would divide in floating point.
SELECT sales_person_id, sales_person_name, territory_name, count(*) AS total_orders, sum(totaldue) AS total_sales,
       (sign(total_sales) * (((abs(total_sales) * 10000)::HUGEINT + 50 * count(totaldue))
           // (100 * count(totaldue))))::DECIMAL(36, 0) * 0.01 AS avg_sales_per_order,
       rank() OVER (ORDER BY total_sales DESC NULLS FIRST) AS sales_rank
FROM fact_lines
JOIN salesperson_names USING (salespersonid)
GROUP BY 1, 2, 3
ORDER BY sales_rank, sales_person_id
LIMIT 10
