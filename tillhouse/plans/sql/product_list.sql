select entity_id as source_product_id, sku, type_id as product_type from catalog_product_entity
