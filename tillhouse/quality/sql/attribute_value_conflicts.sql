select
    entity_id as source_product_id, attribute_id, count(distinct rounded) as distinct_values,
    min(rounded) as lowest_value, max(rounded) as chosen_value, max(rounded) filter (store_id = 0) as default_value
from (select *, try_cast(round(value_decimal, 2) as decimal(12, 2)) as rounded from catalog_entity_value)
where source_table = 'catalog_product_entity_decimal' and attribute_id in (74, 78, 79, 189)
    and entity_id in (select entity_id from catalog_product_entity)
group by all
having count(distinct rounded) > 1
