SELECT * FROM product
QUALIFY row_number() OVER (PARTITION BY productid ORDER BY data_date DESC) = 1
