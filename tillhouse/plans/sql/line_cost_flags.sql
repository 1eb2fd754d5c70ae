select source_order_item_id as item_id, base_cost, has_cost_data from stg_order_items
