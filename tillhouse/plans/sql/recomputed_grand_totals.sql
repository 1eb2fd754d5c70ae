select
    entity_id, grand_total,
    try_cast(subtotal + shipping_amount + shipping_tax_amount + discount_amount as decimal(20, 4))::varchar
        as recomputed_total
from sales_order
