select
    lower(trim(coupon_code, ' ')) as coupon, count(*) as order_count, count(*) - count(customer_id) as guest_orders,
    count(distinct customer_id) as customer_count, sum(subtotal) as revenue,
    coalesce(sum(discount_amount), 0) as discount_total, min(created_at) as first_used, max(created_at) as last_used
from valid_orders
where trim(coupon_code, ' ') <> ''
group by all
