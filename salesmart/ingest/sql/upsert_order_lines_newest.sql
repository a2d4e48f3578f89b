WITH arrivals AS (
    SELECT *, EXISTS (
        FROM salesorderdetail e
        WHERE e.salesorderid = l.salesorderid AND e.salesorderdetailid = l.salesorderdetailid
          AND e.data_date < l.data_date AND e.modifieddate > l.modifieddate
    ) AS refused
    FROM (SELECT DISTINCT * FROM salesorderdetail) l
)
SELECT * EXCLUDE (data_date, refused), count(*) FILTER (refused) OVER line AS refused_versions
FROM arrivals
WINDOW line AS (PARTITION BY salesorderid, salesorderdetailid)
QUALIFY data_date = max(data_date) FILTER (NOT refused) OVER line
