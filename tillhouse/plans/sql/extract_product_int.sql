select value_id, attribute_id, entity_id, try_cast(value_int as int) as value
from catalog_entity_value
where source_table = 'catalog_product_entity_int'
