SELECT * EXCLUDE (data_date) FROM conformed_cart_records
