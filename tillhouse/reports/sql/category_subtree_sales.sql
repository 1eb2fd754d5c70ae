with held as (
    select distinct ancestor_id, product_id
    from category_ancestors
    join category_members on category_id = source_category_id
)
select
    entity_id as source_category_id,
    (select count(*) from category_ancestors a where a.ancestor_id = entity_id) as category_count,
    count(distinct product_id) as product_count,
    coalesce(sum(line_units), 0)::bigint as units, coalesce(sum(line_cost), 0) as cost_total
from catalog_category_entity
left join held on ancestor_id = entity_id
left join sold_lines using (product_id)
group by entity_id
