select item_id, entity_id as order_id from sales_order_item line left join sales_order on entity_id = line.order_id
