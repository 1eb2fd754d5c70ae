select
    entity_id, subtotal, o.grand_total,
    if(subtotal >= 0 and total_value >= 0, 'Valid', 'Invalid') as financials_check
from extract_sales_order o
join grand_total_values using (entity_id)
