SELECT md5(rowguid) AS sales_territory_history_id, rowguid AS nk_sales_territory_history,
       md5(businessentityid::VARCHAR) AS sales_person_id, md5(territoryid::VARCHAR) AS sales_territory_id,
       strftime(startdate, '%Y%m%d')::INT AS start_date,
       if(enddate IN (FROM calendar_days), strftime(enddate, '%Y%m%d')::INT, NULL) AS end_date,
       modifieddate AS modified_date, TIMESTAMP '2025-01-01' AS created_at, TIMESTAMP '2025-01-01' AS updated_at
FROM assignments
WHERE source_table = 'salesterritoryhistory'
  AND businessentityid IN (SELECT businessentityid FROM salesperson)
  AND territoryid IN (SELECT nk_territory FROM dim_sales_territory)
  AND startdate IN (FROM calendar_days)
