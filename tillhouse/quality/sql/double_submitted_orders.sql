with paired as (
    select
        entity_id, customer_id, lag(entity_id) over alike as previous_order_id,
        epoch_us(created_at) - epoch_us(lag(created_at) over alike) as gap
    from sales_order
    where customer_id is not null and subtotal is not null and created_at is not null
    window alike as (partition by customer_id, subtotal order by created_at, entity_id)
)
select entity_id as source_order_id, customer_id as source_customer_id, previous_order_id, gap // 1000000 as gap_seconds
from paired
where gap <= 15 * 60 * 1000000
