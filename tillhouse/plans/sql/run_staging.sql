select 'stg_customers' as table_name, count(*) as row_count, count(distinct source_customer_id) as entity_count
from stg_customers
union all select 'stg_customer_address', count(*), count(distinct source_address_id) from stg_customer_address
union all select 'stg_orders', count(*), count(distinct source_order_id) from stg_orders
union all select 'stg_order_items', count(*), count(distinct source_order_item_id) from stg_order_items
union all select 'stg_categories', count(*), count(distinct source_category_id) from stg_categories
union all select 'stg_products', count(*), count(distinct source_product_id) from stg_products
union all select 'stg_product_category', count(*), count(distinct source_product_id) from stg_product_category
