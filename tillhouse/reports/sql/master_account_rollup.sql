select
    parent_customer_id as master_customer_id, count(distinct customer_id) as subaccount_count,
    (select count(*) from valid_orders own where own.customer_id = parent_customer_id) as own_orders,
    (select coalesce(sum(subtotal), 0) from valid_orders own where own.customer_id = parent_customer_id) as own_revenue,
    count(entity_id) as subaccount_orders, coalesce(sum(subtotal), 0) as subaccount_revenue
from account_links
left join valid_orders using (customer_id)
group by parent_customer_id
