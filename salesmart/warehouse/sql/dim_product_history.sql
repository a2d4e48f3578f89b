WITH runs AS (
    SELECT DISTINCT *, (data_date + 1)::TIMESTAMP AS run FROM product
), openings AS (
    SELECT * FROM runs
    QUALIFY standardcost IS DISTINCT FROM lag(standardcost) OVER (PARTITION BY productid ORDER BY run)
)
SELECT md5(productid::VARCHAR) AS product_id, productid AS nk_product, name, productnumber AS product_number,
       makeflag AS make_flag, finishedgoodsflag AS finished_goods_flag, color, safetystocklevel AS safety_stock_level,
       reorderpoint AS reorder_point, standardcost AS standard_cost, listprice AS list_price, size,
       sizeunitmeasurecode AS size_unit_measure_code, weightunitmeasurecode AS weight_unit_measure_code, weight,
       daystomanufacture AS days_to_manufacture, productline AS product_line, class, style,
       productsubcategoryid AS product_subcategory_id, productmodelid AS product_model_id,
       sellstartdate AS sell_start_date, sellenddate AS sell_end_date, discontinueddate AS discontinued_date,
       modifieddate AS modified_date, run AS created_at, run AS updated_at, md5(productid || '-' || run) AS scd_id,
       run AS scd_updated_at, run AS valid_from, lead(run) OVER (PARTITION BY productid ORDER BY run) AS valid_to
FROM openings
