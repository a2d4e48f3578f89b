SELECT md5(businessentityid::VARCHAR) AS store_id, businessentityid AS nk_store, name,
       if(salespersonid IN (SELECT businessentityid FROM salesperson), md5(salespersonid::VARCHAR), NULL)
           AS sales_person_id,
       demographics, modifieddate AS modified_date,
       TIMESTAMP '2025-01-01' AS created_at, TIMESTAMP '2025-01-01' AS updated_at
FROM salesstore
