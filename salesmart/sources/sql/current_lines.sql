SELECT * FROM salesorderdetail
QUALIFY row_number() OVER (PARTITION BY salesorderid, salesorderdetailid ORDER BY data_date DESC) = 1
