select * from sales_order_change qualify row_number() over (partition by entity_id order by change_id desc) = 1
