select product_key, source_product_id, source_parent_product_id, parent_product_key from dim_products
