select *, revenue::double / nullif(sum(revenue) over (partition by order_year), 0)::double as revenue_share
from (
    select
        year(o.created_at)::int as order_year, group_id as customer_group_id,
        trim(customer_group_code, ' ') as customer_group_name,
        count(*) as order_count, count(distinct customer_id) as customer_count, sum(subtotal) as revenue
    from valid_orders o
    join customer_entity buyer on buyer.entity_id = customer_id
    left join customer_group g on g.customer_group_id = group_id
    group by 1, 2, 3
)
