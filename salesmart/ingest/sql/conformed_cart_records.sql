WITH split AS (
    SELECT record_id, data_date, string_split(header_line, ',') AS names,
           regexp_full_match(record_text || ',', '(("([^"]|"")*"|[^",\r\n]*),)+') AS well_quoted,
           regexp_extract_all(record_text || ',', '("([^"]|"")*"|[^",\r\n]*),', 1) AS raw_fields
    FROM shoppingcartitem_csv
), cells AS (
    SELECT record_id, name, if(raw LIKE '"%', replace(raw[2:-2], '""', '"'), raw) AS cell
    FROM (SELECT record_id, unnest(names) AS name, unnest(raw_fields) AS raw FROM split)
    WHERE name IN ('shoppingcartitemid', 'shoppingcartid', 'quantity', 'productid', 'datecreated', 'modifieddate')
), parsed AS (
    SELECT *,
           try_cast(regexp_extract(cell, '^(-?[0-9]+)(\.0)?$', 1) AS BIGINT) AS whole,
           try_cast(regexp_extract(cell, '^\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?$') AS TIMESTAMP)
               AS moment
    FROM cells
), records AS (
    SELECT record_id,
           bool_or(cell <> '' AND CASE
               WHEN name IN ('shoppingcartitemid', 'productid') THEN whole IS NULL
               WHEN name = 'quantity' THEN try_cast(whole AS INT) IS NULL
               WHEN name IN ('datecreated', 'modifieddate') THEN moment IS NULL OR year(moment) < 1
           END) AS mistyped,
           bool_or(cell = '') AS has_empty,
           {
               shoppingcartitemid: max(whole) FILTER (name = 'shoppingcartitemid'),
               shoppingcartid: max(cell) FILTER (name = 'shoppingcartid'),
               quantity: max(try_cast(whole AS INT)) FILTER (name = 'quantity'),
               productid: max(whole) FILTER (name = 'productid'),
               datecreated: max(moment) FILTER (name = 'datecreated'),
               modifieddate: max(moment) FILTER (name = 'modifieddate')
           } AS item
    FROM parsed
    GROUP BY record_id
), judged AS (
    SELECT *,
           CASE
               WHEN NOT well_quoted OR len(names) <> len(raw_fields) THEN 'shape'
               WHEN mistyped THEN 'type'
               WHEN has_empty OR NOT list_has_all(names, ['shoppingcartitemid', 'shoppingcartid', 'productid'])
                   THEN 'missing'
               WHEN length(item.shoppingcartid) > 50 THEN 'length'
               WHEN item.quantity < 1 THEN 'range'
           END AS fault
    FROM split
    LEFT JOIN records USING (record_id)
)
SELECT record_id, data_date, fault, unnest(if(fault IS NULL, item, NULL)) FROM judged
