select value_id, attribute_id, store_id, entity_id, value_varchar as value
from catalog_entity_value
where source_table = 'catalog_product_entity_varchar'
