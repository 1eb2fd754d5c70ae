with named(table_name, column_name, row_id, missing_id, parent) as (
    select 'customer_subaccount', 'customer_id', entity_id, customer_id, 'customer_entity' from customer_subaccount
    union all select 'customer_subaccount', 'parent_customer_id', entity_id, parent_customer_id, 'customer_entity'
        from customer_subaccount
    union all select 'sales_order', 'customer_id', entity_id, customer_id, 'customer_entity' from sales_order
    union all select 'sales_order_address', 'parent_id', entity_id, parent_id, 'sales_order' from sales_order_address
    union all select 'sales_order_item', 'order_id', item_id, order_id, 'sales_order' from sales_order_item
    union all select table_name, 'entity_id', value_id, entity_id, regexp_replace(table_name, '_[a-z]+$', '')
        from extract_attribute_values
    union all select table_name, 'attribute_id', value_id, attribute_id, 'eav_attribute' from extract_attribute_values
    union all select 'catalog_product_super_link', 'product_id', link_id, product_id, 'catalog_product_entity'
        from extract_product_super_link
    union all select 'catalog_product_super_link', 'parent_id', link_id, parent_id, 'catalog_product_entity'
        from extract_product_super_link
    union all select 'catalog_category_product', 'product_id', link_id, product_id, 'catalog_product_entity'
        from extract_category_product
    union all select 'catalog_category_product', 'category_id', link_id, category_id, 'catalog_category_entity'
        from extract_category_product
)
select * exclude (parent)
from named
where missing_id is not null
    and not exists (select 1 from raw_keys k where k.table_name = parent and key_value = missing_id)
