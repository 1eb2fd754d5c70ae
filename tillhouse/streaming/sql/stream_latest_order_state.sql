select
    entity_id as source_order_id, change_id as last_change_id, changed_at, customer_id as source_customer_id,
    status as order_status, try_cast(round(subtotal, 2) as decimal(12, 2)) as subtotal, grand_total,
    operation = 'delete' as is_deleted
from deciding_changes
