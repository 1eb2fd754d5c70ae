select a.entity_id, parent_id, a.region, a.city, a.postcode, a.created_at, a.updated_at
from (select entity_id as parent_id, unnest(addresses) as a from customer_entity)
where a is not null
