SELECT salesorderid,
       CASE
           WHEN orderdate IS NULL THEN 'no_header'
           WHEN lines IS NULL THEN 'no_lines'
           WHEN abs(subtotal - amount) > 0.01 THEN 'subtotal'
           WHEN totaldue IS NULL THEN 'no_total'
           WHEN abs(totaldue - subtotal - taxamt - freight) > 0.01 THEN 'total'
       END AS problem,
       coalesce(lines, 0) AS line_count, coalesce(amount, 0) AS line_total, subtotal, totaldue
FROM current_headers
FULL JOIN (SELECT salesorderid, count(*) AS lines, sum(amount) AS amount FROM priced_lines GROUP BY 1)
    USING (salesorderid)
WHERE problem IS NOT NULL
