select entity_id, group_id, created_at, updated_at from customer_entity
