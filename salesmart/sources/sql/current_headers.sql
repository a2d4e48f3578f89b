SELECT * FROM salesorderheader
QUALIFY row_number() OVER (PARTITION BY salesorderid ORDER BY data_date DESC) = 1
