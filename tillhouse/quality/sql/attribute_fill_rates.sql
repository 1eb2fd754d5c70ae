with filled as (
    select distinct entity_id, attribute_id, type_id
    from catalog_entity_value
    join catalog_product_entity using (entity_id)
    where source_table = 'catalog_product_entity_varchar' and value_varchar is not null
        or source_table = 'catalog_product_entity_decimal' and value_decimal is not null
        or source_table = 'catalog_product_entity_int' and value_int is not null
),
types as (select type_id as product_type, count(*) as product_count from catalog_product_entity group by all),
grid as (
    select attribute_id, attribute_code, unnest((select list(types) from types), recursive := true)
    from eav_attribute
    where entity_type_id = 4
),
counted as (
    select
        *,
        (
            select count(*) from filled f
            where f.attribute_id = g.attribute_id and type_id is not distinct from product_type
        ) as filled_count
    from grid g
)
select *, filled_count / product_count as fill_rate from counted
