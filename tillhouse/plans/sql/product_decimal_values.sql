select entity_id, value_id, attribute_id, value
from catalog_product_entity
left join extract_product_decimal using (entity_id)
