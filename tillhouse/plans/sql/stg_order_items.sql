select
    item_id as source_order_item_id, order_id as source_order_id, product_id as source_product_id,
    qty_ordered, base_cost, if(base_cost is null, 'No', 'Yes') as has_cost_data
from extract_sales_order_item
