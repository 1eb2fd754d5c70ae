select item_id, order_id, product_id, qty_ordered from sales_order_item
