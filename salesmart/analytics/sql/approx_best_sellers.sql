SELECT productid, count(*) AS approx_lines, (sum(count(*)) OVER ())::BIGINT AS total_lines
FROM current_lines
GROUP BY productid
QUALIFY approx_lines >= total_lines * 0.005::DOUBLE
