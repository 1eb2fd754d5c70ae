select
    entity_id,
    live.total_qty_ordered as live_total_qty_ordered, live.subtotal as live_subtotal,
    live.shipping_amount as live_shipping_amount, live.shipping_tax_amount as live_shipping_tax_amount,
    live.discount_amount as live_discount_amount,
    raw.total_qty_ordered, raw.subtotal, raw.shipping_amount, raw.shipping_tax_amount, raw.discount_amount
from sales_order live
join extract_sales_order raw using (entity_id)
