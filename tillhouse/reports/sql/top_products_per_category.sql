select
    category_id as source_category_id,
    row_number() over (partition by category_id order by units desc, product_id)::int as sales_rank,
    product_id as source_product_id, sku, units
from (select product_id, sum(line_units)::bigint as units from sold_lines group by all)
join category_members using (product_id)
join catalog_product_entity on entity_id = product_id
where units > 0
qualify sales_rank <= 10
