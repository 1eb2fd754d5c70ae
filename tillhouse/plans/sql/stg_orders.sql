select
    entity_id as source_order_id, customer_id as source_customer_id, account_type as placed_by_account_type,
    status as order_status, o.created_at, o.updated_at, total_qty_ordered,
    o.subtotal, shipping_amount, shipping_tax_amount, discount_amount, coupon_code, o.grand_total,
    region as shipping_region, city as shipping_city, postcode as shipping_postcode, financials_check
from extract_sales_order o
join order_verdicts using (entity_id)
left join stg_customers buyer on buyer.source_customer_id = customer_id
left join shipping_addresses on order_id = entity_id
