select
    entity_id as source_product_id, p.sku, count(item_id) as line_count, count(distinct order_id) as order_count,
    count(item_id) - count(base_cost) as uncosted_lines,
    coalesce(sum(line_units), 0)::bigint as units, coalesce(sum(line_cost), 0) as cost_total
from catalog_product_entity p
full join sold_lines on product_id = entity_id
group by all
