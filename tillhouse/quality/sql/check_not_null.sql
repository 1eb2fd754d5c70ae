with filled as (
    select 'customer_entity' as table_name, count(columns(['entity_id', 'group_id'])) from customer_entity
    union all by name select 'customer_group' as table_name, count(columns(*)) from customer_group
    union all by name select 'customer_address_entity' as table_name, count(columns(['entity_id', 'parent_id']))
        from extract_customer_address_entity
    union all by name select 'customer_subaccount' as table_name, count(columns(*)) from customer_subaccount
    union all by name select 'sales_order' as table_name, count(columns(['entity_id', 'shipping_address_id']))
        from sales_order
    union all by name
        select 'sales_order_address' as table_name, count(columns(['entity_id', 'parent_id', 'customer_address_id']))
        from sales_order_address
    union all by name select 'sales_order_item' as table_name, count(columns(['item_id', 'order_id']))
        from sales_order_item
    union all by name select 'eav_attribute' as table_name, count(columns('_id$')) from eav_attribute
    union all by name select 'eav_attribute_option' as table_name, count(columns('_id$')) from option_elements
    union all by name select 'eav_attribute_option_value' as table_name, count(columns('_id$'))
        from extract_eav_attribute_option_value
    union all by name select 'catalog_product_entity' as table_name, count(columns(['entity_id']))
        from catalog_product_entity
    union all by name select 'catalog_product_entity_varchar' as table_name, count(columns('_id$'))
        from extract_product_varchar
    union all by name select 'catalog_product_entity_decimal' as table_name, count(columns('_id$'))
        from extract_product_decimal
    union all by name select 'catalog_product_entity_int' as table_name, count(columns('_id$'))
        from extract_product_int
    union all by name select 'catalog_product_super_link' as table_name, count(columns('_id$'))
        from extract_product_super_link
    union all by name select 'catalog_category_entity' as table_name, count(columns(['entity_id']))
        from catalog_category_entity
    union all by name select 'catalog_category_entity_varchar' as table_name, count(columns('_id$'))
        from extract_category_varchar
    union all by name select 'catalog_category_product' as table_name, count(columns('_id$'))
        from extract_category_product
)
select
    table_name, column_name, row_count, row_count - filled_count as null_count,
    if(column_name in ('shipping_address_id', 'customer_address_id'), 'warning', 'error') as severity
from (unpivot filled on columns(* exclude (table_name)) into name column_name value filled_count)
join run_extraction using (table_name)
