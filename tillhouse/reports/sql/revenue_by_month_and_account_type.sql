select
    month, account_type, count(*) as order_count, count(distinct buyer.entity_id) as customer_count,
    sum(subtotal) as revenue, sum(subtotal)::double / count(*) as average_order
from valid_orders
left join account_types buyer on buyer.entity_id = customer_id
group by all
