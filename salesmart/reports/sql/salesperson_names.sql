SELECT nk_sales_person AS salespersonid, sales_person_id, first_name AS sales_person_name, name AS territory_name
FROM dim_sales_person
LEFT JOIN dim_sales_territory USING (sales_territory_id)
