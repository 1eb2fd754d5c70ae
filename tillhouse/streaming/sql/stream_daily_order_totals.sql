select
    created_at::date as order_date, count(*) as order_count, count(*) - count(customer_id) as guest_orders,
    count(*) filter (financials_check = 'Invalid') as invalid_orders,
    coalesce(sum(v.subtotal) filter (financials_check = 'Valid'), 0) as revenue
from sales_order
join order_verdicts v using (entity_id)
group by all
