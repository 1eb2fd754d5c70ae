select * replace (round(qty_ordered)::int as qty_ordered, round(base_cost, 2)::decimal(12, 2) as base_cost)
from sales_order_item
