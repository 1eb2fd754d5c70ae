select * from catalog_category_entity
