SELECT *
FROM current_lines
JOIN (SELECT salesorderid, salesorderdetailid, min(data_date) AS first_data_date FROM salesorderdetail GROUP BY ALL)
    USING (salesorderid, salesorderdetailid)
