WITH payloads AS (
    SELECT lookup_id, modifieddate, json_extract(if(json_valid(payload), payload, NULL), '$[*]') AS items
    FROM lookups
    WHERE source_table = 'currency'
), entries AS (
    SELECT lookup_id, modifieddate AS fetched_at, unnest(items) AS entry, generate_subscripts(items, 1) AS position
    FROM payloads
    WHERE len(list_filter(items, lambda item: json_type(item) IS DISTINCT FROM 'OBJECT')) = 0
), fields AS (
    SELECT *, entry ->> 'currencycode' AS currencycode, entry ->> 'name' AS name, entry ->> 'modifieddate' AS given
    FROM entries
)
SELECT currencycode, name, coalesce(try_cast(given AS TIMESTAMP), fetched_at) AS modifieddate
FROM fields
WHERE length(currencycode) <= 3 AND name IS NOT NULL
  AND (given IS NULL OR given = strftime(try_cast(given AS TIMESTAMP), '%Y-%m-%d %H:%M:%S'))
QUALIFY row_number() OVER (PARTITION BY currencycode ORDER BY lookup_id DESC, position DESC) = 1
