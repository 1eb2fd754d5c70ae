select entity_id, entity_id in (select parent_customer_id from customer_subaccount) as has_subaccounts
from customer_entity
