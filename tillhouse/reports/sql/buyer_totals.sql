select
    customer_id as source_customer_id, max(created_at) as last_order_at,
    count(*) as order_count, sum(subtotal) as revenue
from valid_orders
where created_at is not null and customer_id in (select entity_id from customer_entity)
group by all
