select 'dim_customers' as table_name, count(*) as row_count, count(*) - count(parent_customer_key) as null_key_rows
from dim_customers
union all select 'dim_products', count(*), count(*) - count(parent_product_key) from dim_products
union all select 'dim_categories', count(*), count(*) - count(parent_category_key) from dim_categories
union all select 'fact_orders', count(*), count(*) - count(customer_key) from fact_orders
union all select 'fact_order_items', count(*), count(*) - count(product_key) from fact_order_items
union all
select 'bridge_product_category', count(*), count(*) - count(product_key + category_key) from bridge_product_category
