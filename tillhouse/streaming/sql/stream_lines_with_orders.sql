select
    item_id as source_order_item_id, order_id as source_order_id, product_id as source_product_id,
    customer_id as source_customer_id, status as order_status, created_at, qty_ordered, base_cost
from extract_sales_order_item
join sales_order on entity_id = order_id
