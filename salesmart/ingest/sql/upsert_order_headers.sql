SELECT * EXCLUDE (data_date),
       if(salesorderid IN (SELECT salesorderid FROM salesorderheader WHERE data_date <= DATE '2024-08-31'),
          TIMESTAMP '2024-09-01', TIMESTAMP '2025-01-01') AS created_at
FROM current_headers
