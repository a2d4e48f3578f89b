WITH sequenced AS (
    SELECT rowguid, businessentityid, startdate::DATE AS start_day,
           max(coalesce(enddate::DATE, DATE 'infinity')) OVER (
               PARTITION BY businessentityid ORDER BY startdate::DATE, rowguid
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS covered
    FROM assignments
    WHERE source_table = 'salesterritoryhistory' AND businessentityid IS NOT NULL AND startdate IS NOT NULL
      AND (enddate IS NULL OR enddate::DATE >= startdate::DATE)
)
SELECT rowguid, businessentityid, start_day, nullif(covered, DATE 'infinity') AS covered_until,
       if(covered >= start_day, 'overlap', 'gap') AS problem,
       if(covered >= start_day, 0, start_day - covered - 1)::INT AS gap_days
FROM sequenced
WHERE covered <> start_day - 1
