select * exclude (customer_note) replace (
    try_cast(round(total_qty_ordered) as int) as total_qty_ordered,
    try_cast(round(subtotal, 2) as decimal(12, 2)) as subtotal,
    try_cast(round(shipping_amount, 2) as decimal(12, 2)) as shipping_amount,
    try_cast(round(shipping_tax_amount, 2) as decimal(12, 2)) as shipping_tax_amount,
    try_cast(round(discount_amount, 2) as decimal(12, 2)) as discount_amount
)
from sales_order
