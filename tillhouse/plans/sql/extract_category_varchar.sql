select value_id, entity_id, attribute_id, value_varchar as value
from catalog_entity_value
where source_table = 'catalog_category_entity_varchar'
