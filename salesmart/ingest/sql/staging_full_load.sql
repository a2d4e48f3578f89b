SELECT table_name, if(count(row_key) = 0, 'skipped', 'success') AS status, count(row_key) AS rows_extracted,
       count(bad) AS rows_quarantined, count(row_key) - count(bad) AS rows_staged
FROM load_order
LEFT JOIN (SELECT * FROM source_rows WHERE is_current) USING (table_name)
LEFT JOIN (SELECT *, true AS bad FROM quarantined_rows) USING (table_name, row_key)
GROUP BY table_name
UNION ALL
SELECT 'currency', if(count(*) = 0, 'skipped', 'success'), count(*), 0, count(*) FROM currency_feed_load
