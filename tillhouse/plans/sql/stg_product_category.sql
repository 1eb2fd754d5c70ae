select product_id as source_product_id, category_id as source_category_id, position from extract_category_product
