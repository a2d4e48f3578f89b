WITH offered AS (
    SELECT DISTINCT *, modifieddate::DATE AS batch_date, if(data_date <= DATE '2024-08-31', 1, 2) AS attempt
    FROM salesorderheader
)
SELECT batch_date, landed_by, count(*) FILTER (attempt = landed_by) AS rows_landed,
       sum(totaldue) FILTER (attempt = landed_by) AS total_due, count(*) AS rows_offered
FROM (SELECT *, min(attempt) OVER (PARTITION BY batch_date) AS landed_by FROM offered)
GROUP BY batch_date, landed_by
