select
    month, type_id as product_type, count(*) as line_count, count(base_cost) as costed_lines,
    count(*) filter (base_cost = 0) as zero_cost_lines, count(base_cost) / count(*) as coverage
from sold_lines
left join catalog_product_entity on entity_id = product_id
group by month, type_id
