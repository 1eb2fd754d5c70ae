select
    entity_id,
    case
        when entity_id in (select customer_id from customer_subaccount) then 'Subaccount'
        when entity_id in (select parent_customer_id from customer_subaccount) then 'Master'
        else 'Standalone'
    end as account_type
from customer_entity
