SELECT salesorderid, salesorderdetailid, if(data_date <= DATE '2024-08-31', 1, 2) AS batch_number,
       row_number() OVER (ORDER BY batch_number, salesorderid, salesorderdetailid) AS sequence_id
FROM current_lines
