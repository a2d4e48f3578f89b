SELECT business_date, l.* EXCLUDE (data_date)
FROM salesorderdetail l
JOIN (VALUES (DATE '2024-08-31'), (DATE '2024-09-01')) runs(business_date) ON data_date <= business_date
QUALIFY row_number() OVER (PARTITION BY business_date, salesorderid, salesorderdetailid ORDER BY data_date DESC) = 1
    AND modifieddate::DATE = business_date
