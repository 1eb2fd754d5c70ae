select distinct category_id, product_id
from extract_category_product
where product_id in (select entity_id from catalog_product_entity)
    and category_id in (select entity_id from catalog_category_entity)
