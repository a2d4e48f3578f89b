SELECT customerid, concat(firstname, ' ', middlename, ' ', lastname) AS customer_name
FROM salescustomer
LEFT JOIN person ON businessentityid = personid
