select row_number() over (order by entity_id) as order_number, entity_id from sales_order
