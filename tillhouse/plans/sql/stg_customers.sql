select
    c.entity_id as source_customer_id,
    (select trim(customer_group_code, ' ') from customer_group g where g.customer_group_id = c.group_id)
        as customer_group_name,
    c.group_id as customer_group_id, t.account_type, link.parent_customer_id as parent_source_customer_id,
    created_at, updated_at
from customer_entity c
join account_types t using (entity_id)
left join customer_subaccount link on link.customer_id = c.entity_id
