SELECT nk_product, name, standard_cost, valid_from, valid_to FROM dim_product_history
