with keyed as (
    select row_number() over (order by source_customer_id, parent_source_customer_id) as customer_key, *
    from stg_customers
)
select
    *,
    (select min(customer_key) from keyed above where above.source_customer_id = k.parent_source_customer_id)
        as parent_customer_key
from keyed k
