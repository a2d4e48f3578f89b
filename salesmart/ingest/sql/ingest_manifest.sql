WITH slots AS (
    SELECT table_name, unnest(generate_series(DATE '2024-09-01', DATE '2024-12-31', INTERVAL 1 DAY))::DATE AS data_date
    FROM load_order
), arrivals AS (
    SELECT table_name, coalesce(data_date, modified_day) AS data_date, modified_day FROM source_rows
)
SELECT table_name, data_date, if(count(*) FILTER (modified_day = data_date) = 0, 'skipped', 'success') AS status,
       count(*) FILTER (modified_day = data_date) AS batch_rows,
       count(*) FILTER (modified_day <> data_date) AS missed_rows
FROM slots
LEFT JOIN arrivals USING (table_name, data_date)
GROUP BY table_name, data_date
