with variants as (
    select parent_id, product_id, coalesce(sum(line_units), 0) as sold, coalesce(sum(line_cost), 0) as cost
    from (select distinct parent_id, product_id from extract_product_super_link)
    left join sold_lines using (product_id)
    where parent_id in (select entity_id from catalog_product_entity)
        and product_id in (select entity_id from catalog_product_entity)
    group by all
)
select
    parent_id as source_parent_product_id, count(*) as variant_count, sum(sold)::bigint as units,
    sum(cost) as cost_total, first(product_id order by sold desc, product_id) as top_variant_id
from variants
group by all
