select
    line.*, coalesce(qty_ordered, 0) as line_units,
    coalesce(qty_ordered * base_cost::decimal(38, 2), 0) as line_cost,
    date_trunc('month', created_at)::date as month
from extract_sales_order_item line
left join sales_order on entity_id = order_id
