with counted as (
    select 'dim_customers' as table_name, count(*) as row_count, list_value(unpack(count(columns(*)))) as filled,
        'customer_key source_customer_id customer_group_name customer_group_id account_type '
        || 'parent_source_customer_id created_at updated_at parent_customer_key' as names
    from dim_customers
    union all
    select 'dim_products', count(*), list_value(unpack(count(columns(*)))),
        'product_key source_product_id sku product_type product_name price cost weight shipping_cost supplier_id '
        || 'source_parent_product_id parent_product_key'
    from dim_products
    union all
    select 'dim_categories', count(*), list_value(unpack(count(columns(*)))),
        'category_key source_category_id category_name source_parent_category_id level path parent_category_key'
    from dim_categories
    union all
    select 'fact_orders', count(*), list_value(unpack(count(columns(*)))),
        'source_order_id customer_key placed_by_account_type order_status created_at updated_at total_qty_ordered '
        || 'subtotal shipping_amount shipping_tax_amount discount_amount coupon_code grand_total '
        || 'shipping_region shipping_city shipping_postcode financials_check'
    from fact_orders
    union all
    select 'fact_order_items', count(*), list_value(unpack(count(columns(*)))),
        'source_order_item_id source_order_id product_key qty_ordered base_cost has_cost_data'
    from fact_order_items
    union all
    select 'bridge_product_category', count(*), list_value(unpack(count(columns(*)))),
        'product_key category_key position'
    from bridge_product_category
)
select
    table_name, unnest(string_split(names, ' ')) as column_name, generate_subscripts(filled, 1)::int as ordinal,
    row_count, unnest(filled) as filled_count
from counted
