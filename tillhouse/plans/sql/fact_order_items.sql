select source_order_item_id, header.source_order_id, product_key, qty_ordered, base_cost, has_cost_data
from stg_order_items line
left join dim_products using (source_product_id)
left join stg_orders header on header.source_order_id = line.source_order_id
