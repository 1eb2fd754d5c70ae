with stores as (select 0::bigint as store_id union select store_id from catalog_entity_value),
grid as (select entity_id, unnest((select list(store_id) from stores)) as store_id from catalog_product_entity),
prices as (
    select entity_id, store_id, try_cast(round(value_decimal, 2) as decimal(12, 2)) as value
    from catalog_entity_value
    where source_table = 'catalog_product_entity_decimal' and attribute_id = 74
)
select
    entity_id as source_product_id, store_id,
    (
        select value from extract_product_varchar v
        where v.entity_id = g.entity_id and attribute_id = 70 and v.store_id in (0, g.store_id) and value is not null
        order by v.store_id = 0, lower(value) desc, value desc limit 1
    ) as product_name,
    (
        select value from prices v
        where v.entity_id = g.entity_id and v.store_id in (0, g.store_id) and value is not null
        order by v.store_id = 0, value desc limit 1
    ) as price
from grid g
