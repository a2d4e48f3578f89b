WITH RECURSIVE holdings(customerid, shared) AS (
    SELECT customerid, 'person ' || personid FROM salescustomer
    UNION SELECT customerid, 'store ' || storeid FROM salescustomer
    UNION SELECT customerid, 'card ' || creditcardid FROM current_headers SEMI JOIN salescustomer USING (customerid)
), spokes AS (
    SELECT customerid, min(customerid) OVER (PARTITION BY shared) AS hub FROM holdings WHERE shared IS NOT NULL
), neighbours(one, other) AS (
    SELECT customerid, hub FROM spokes UNION SELECT hub, customerid FROM spokes
), reached(origin, customerid) AS (
    SELECT customerid, customerid FROM salescustomer
    UNION
    SELECT origin, other FROM reached JOIN neighbours ON one = customerid WHERE other > origin
), members AS (
    SELECT customerid, min(origin) AS group_id FROM reached GROUP BY customerid
)
SELECT customerid, group_id, count(*) OVER (PARTITION BY group_id) AS group_size,
       coalesce(sum(spent) OVER (PARTITION BY group_id), 0) AS group_spent
FROM members
LEFT JOIN (SELECT customerid, sum(totaldue) AS spent FROM current_headers GROUP BY 1) USING (customerid)
