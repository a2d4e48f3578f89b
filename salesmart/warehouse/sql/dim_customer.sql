SELECT md5(c.customerid::VARCHAR) AS customer_id, c.customerid AS nk_customer,
       (SELECT store_id FROM dim_store WHERE nk_store = c.storeid) AS store_id,
       (SELECT sales_territory_id FROM dim_sales_territory WHERE nk_territory = c.territoryid) AS sales_territory_id,
       p.persontype AS person_type, p.namestyle AS name_style, p.title, p.firstname AS first_name,
       p.middlename AS middle_name, p.lastname AS last_name, p.suffix, p.emailpromotion AS email_promotion,
       p.additionalcontactinfo AS additional_contact_info, p.demographics, c.modifieddate AS modified_date,
       TIMESTAMP '2025-01-01' AS created_at, TIMESTAMP '2025-01-01' AS updated_at
FROM salescustomer c
LEFT JOIN person p ON p.businessentityid = c.personid
