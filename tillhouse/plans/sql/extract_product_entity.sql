select * from catalog_product_entity
