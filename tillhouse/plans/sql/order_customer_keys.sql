select entity_id as source_order_id, customer_key
from sales_order
left join dim_customers on source_customer_id = customer_id
