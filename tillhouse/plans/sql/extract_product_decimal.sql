select value_id, attribute_id, entity_id, try_cast(round(value_decimal, 2) as decimal(12, 2)) as value
from catalog_entity_value
where source_table = 'catalog_product_entity_decimal'
