SELECT order_year,
       CASE grouping(territory_group, country, territoryid)
           WHEN 0 THEN 'territory' WHEN 1 THEN 'country' WHEN 3 THEN 'group' ELSE 'all'
       END AS rollup_level,
       territory_group, country, territoryid, count(*) AS order_count, count(DISTINCT customerid) AS customers,
       coalesce(sum(totaldue), 0) AS revenue
FROM (
    SELECT h.*, year(orderdate)::INT AS order_year, coalesce(territorygroup, 'unknown') AS territory_group,
           coalesce(countryregioncode, 'unknown') AS country
    FROM current_headers h
    JOIN lookups ON source_table = 'salesterritory' AND lookup_id = territoryid
)
GROUP BY order_year, ROLLUP (territory_group, country, territoryid)
