select entity_id, customer_group_id, customer_group_code
from sales_order
left join customer_group using (customer_group_id)
