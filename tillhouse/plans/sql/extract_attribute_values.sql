select
    source_table as table_name, value_id, attribute_id,
    if(source_table = 'catalog_product_entity_varchar', store_id, null) as store_id,
    entity_id,
    if(source_table like '%varchar', value_varchar, null) as value_varchar,
    if(source_table like '%decimal', try_cast(round(value_decimal, 2) as decimal(12, 2)), null) as value_decimal,
    if(source_table like '%int', try_cast(value_int as int), null) as value_int
from catalog_entity_value
where source_table in (
    'catalog_product_entity_varchar', 'catalog_product_entity_decimal', 'catalog_product_entity_int',
    'catalog_category_entity_varchar'
)
