SELECT *
FROM (SELECT salesorderid, salesorderdetailid, min(data_date) AS line_date FROM salesorderdetail GROUP BY ALL) l
WHERE NOT EXISTS (FROM salesorderheader h WHERE h.salesorderid = l.salesorderid AND h.data_date <= l.line_date + 3)
