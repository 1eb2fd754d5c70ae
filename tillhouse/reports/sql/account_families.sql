with recursive edges(one, other) as (
    select customer_id, parent_customer_id from account_links
    union select parent_customer_id, customer_id from account_links
),
relatives(member, relative) as (
    select entity_id, entity_id from customer_entity
    union select member, other from relatives join edges on one = relative
),
ordered as (select customer_id as relative, count(*) as orders from sales_order group by all)
select
    member as source_customer_id, min(relative) as family_id, count(*) as family_size,
    coalesce(sum(orders), 0)::bigint as family_orders
from relatives
left join ordered using (relative)
group by all
