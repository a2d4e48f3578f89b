SELECT md5(lookup_id::VARCHAR) AS special_offer_id, lookup_id AS nk_special_offer, description,
       discountpct AS discount_pct, type, category, startdate AS start_date, enddate AS end_date,
       minqty AS min_qty, maxqty AS max_qty, modifieddate AS modified_date,
       TIMESTAMP '2025-01-01' AS created_at, TIMESTAMP '2025-01-01' AS updated_at
FROM lookups
WHERE source_table = 'specialoffer'
