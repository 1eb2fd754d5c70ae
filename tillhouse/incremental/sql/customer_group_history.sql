with moves as (
    select customer_id, customer_group_id, created_at, entity_id
    from sales_order
    where customer_id is not null and customer_group_id is not null and created_at is not null
    qualify customer_group_id is distinct from
        lag(customer_group_id) over (partition by customer_id order by created_at, entity_id)
)
select
    customer_id as source_customer_id, row_number() over life::int as version_number, customer_group_id,
    created_at as valid_from, lead(created_at) over life as valid_to, valid_to is null as is_current
from moves
window life as (partition by customer_id order by created_at, entity_id)
