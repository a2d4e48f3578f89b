SELECT l.table_name, parent_table, l.row_key, parent_key AS missing_key
FROM parent_links l
ANTI JOIN source_rows p ON p.table_name = l.parent_table AND p.key_value = l.parent_key
WHERE l.is_current
UNION ALL
SELECT 'shoppingcartitem', 'product', record_id::VARCHAR, productid::VARCHAR
FROM conformed_cart_records
WHERE fault IS NULL AND productid NOT IN (SELECT productid FROM product)
