select
    category_id as source_category_id, month, count(distinct order_id) as order_count,
    count(distinct product_id) as products_sold, sum(line_units)::bigint as units, sum(line_cost) as cost_total
from sold_lines
join category_members using (product_id)
group by all
