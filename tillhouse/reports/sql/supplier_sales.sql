select
    supplier_id,
    (
        select value from label_elements
        where attribute_id = 174 and store_id = 0 and option_id = supplier_id
        order by lower(value) desc nulls last, value desc limit 1
    ) as supplier_name,
    count(distinct entity_id) as product_count,
    coalesce(sum(line_units), 0)::bigint as units, coalesce(sum(line_cost), 0) as cost_total
from products_with_attributes
left join sold_lines on product_id = entity_id
group by supplier_id
