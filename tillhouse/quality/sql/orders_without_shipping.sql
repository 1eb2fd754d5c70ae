select source_order_id, order_status, grand_total, total_qty_ordered from stg_orders where shipping_postcode is null
