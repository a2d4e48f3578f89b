SELECT modifieddate::DATE AS modified_day, count(*) AS change_count, count(*) FILTER (delay > 0) AS late_changes,
       max(delay)::INT AS max_delay_days
FROM (
    SELECT modifieddate, min(data_date) - modifieddate::DATE AS delay
    FROM salesorderheader GROUP BY salesorderid, modifieddate
)
GROUP BY 1
