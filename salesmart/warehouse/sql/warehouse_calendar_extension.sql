-- Each dated row, with the dates that its fact demands and the fact rows that it gives if they are all found.
WITH territories AS (
    SELECT lookup_id FROM lookups WHERE source_table = 'salesterritory'
), order_lines AS (
    SELECT salesorderid, count(*) AS lines
    FROM current_headers
    JOIN current_lines USING (salesorderid)
    WHERE customerid IN (SELECT customerid FROM salescustomer)
      AND salespersonid IN (SELECT businessentityid FROM salesperson)
      AND territoryid IN (FROM territories)
      AND shipmethodid IN (SELECT lookup_id FROM lookups WHERE source_table = 'shipmethod')
      AND currencyrateid IN (SELECT lookup_id FROM lookups WHERE source_table = 'currencyrate')
      AND specialofferid IN (SELECT lookup_id FROM lookups WHERE source_table = 'specialoffer')
      AND productid IN (SELECT productid FROM product)
    GROUP BY salesorderid
), dated(table_name, names, dates, demanded, fact_rows) AS (
    SELECT 'salesorderheader', ['orderdate', 'duedate', 'shipdate'], [orderdate, duedate, shipdate],
           [orderdate, duedate, shipdate], lines
    FROM current_headers LEFT JOIN order_lines USING (salesorderid)
    UNION ALL
    SELECT source_table, ['quotadate'], [quotadate], [], 1 FROM assignments WHERE source_table = 'salespersonquotahistory'
    UNION ALL
    SELECT source_table, ['startdate', 'enddate'], [startdate, enddate], [startdate],
           (businessentityid IN (SELECT businessentityid FROM salesperson) AND territoryid IN (FROM territories))::INT
    FROM assignments WHERE source_table = 'salesterritoryhistory'
), each_date AS (
    SELECT *, list_append(demanded, moment) AS needed
    FROM (SELECT *, unnest(names) AS column_name, unnest(dates) AS moment FROM dated)
    WHERE moment IS NOT NULL
), judged AS (
    SELECT *, len(list_filter(needed, lambda d: d = d::DATE)) = len(needed) AS all_midnights,
           len(list_filter(needed, lambda d: year(d) BETWEEN 2020 AND 2025)) = len(needed) AS all_covered
    FROM each_date
)
SELECT table_name, column_name, year(moment)::INT AS year_actual, count(*) AS staged_rows,
       count(*) FILTER (year(moment) NOT BETWEEN 2020 AND 2025) AS uncovered_rows,
       coalesce(sum(fact_rows) FILTER (all_midnights AND all_covered), 0)::BIGINT AS fact_rows_before,
       coalesce(sum(fact_rows) FILTER (all_midnights), 0)::BIGINT AS fact_rows_after
FROM judged
GROUP BY 1, 2, 3
