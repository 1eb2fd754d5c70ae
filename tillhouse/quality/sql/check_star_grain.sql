select table_name, source_id, count(*) as row_count
from (
    select 'dim_customers' as table_name, source_customer_id as source_id from dim_customers
    union all select 'dim_products', source_product_id from dim_products
    union all select 'fact_orders', source_order_id from fact_orders
    union all select 'fact_order_items', source_order_item_id from fact_order_items
)
group by all
having count(*) > 1
