select source_order_id, customer_key, o.* exclude (source_order_id, source_customer_id)
from stg_orders o
left join dim_customers using (source_customer_id)
