with recursive below(customer, top, hops) using key (customer, top) as (
    select customer_id, parent_customer_id, 1
    from account_links
    where parent_customer_id not in (select customer_id from account_links)
    union all
    select distinct customer_id, top, hops + 1
    from below b
    join account_links on parent_customer_id = customer
    where not exists (select 1 from recurring.below seen where seen.customer = customer_id and seen.top = b.top)
)
select customer_id as source_customer_id, top as top_master_id, hops
from (select distinct customer_id from account_links)
left join below on customer = customer_id
