WITH delivered AS (
    SELECT *, json_merge_patch(cells, '{"data_date": null}')::VARCHAR AS content,
           (cells ->> 'modifieddate')::TIMESTAMP AS modified, modified_day = data_date AS caught
    FROM source_rows
    WHERE data_date IS NOT NULL
)
SELECT table_name, row_key, if(bool_or(caught), 'different', 'missing') AS drift,
       arg_max(modified, data_date) AS full_modified, arg_max(modified, data_date) FILTER (caught) AS daily_modified
FROM delivered
GROUP BY table_name, row_key
HAVING arg_max(content, data_date) IS DISTINCT FROM arg_max(content, data_date) FILTER (caught)
