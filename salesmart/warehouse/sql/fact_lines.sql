SELECT h.* EXCLUDE (rowguid, modifieddate, data_date), l.* EXCLUDE (salesorderid)
FROM current_headers h
JOIN priced_lines l USING (salesorderid)
WHERE orderdate IN (FROM calendar_days)
  AND duedate IN (FROM calendar_days)
  AND shipdate IN (FROM calendar_days)
  AND customerid IN (SELECT customerid FROM salescustomer)
  AND salespersonid IN (SELECT businessentityid FROM salesperson)
  AND territoryid IN (SELECT lookup_id FROM lookups WHERE source_table = 'salesterritory')
  AND shipmethodid IN (SELECT lookup_id FROM lookups WHERE source_table = 'shipmethod')
  AND currencyrateid IN (SELECT lookup_id FROM lookups WHERE source_table = 'currencyrate')
  AND specialofferid IN (SELECT lookup_id FROM lookups WHERE source_table = 'specialoffer')
  AND productid IN (SELECT productid FROM product)
