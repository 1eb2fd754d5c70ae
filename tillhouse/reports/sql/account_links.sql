select distinct customer_id, parent_customer_id
from customer_subaccount
where customer_id <> parent_customer_id
    and customer_id in (select entity_id from customer_entity)
    and parent_customer_id in (select entity_id from customer_entity)
