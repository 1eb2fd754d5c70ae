-- One row for every row of every raw table.
select 'customer_entity' as table_name, entity_id as key_value from customer_entity
union all select 'customer_group', customer_group_id from customer_group
union all select 'customer_address_entity', entity_id from extract_customer_address_entity
union all select 'customer_subaccount', entity_id from customer_subaccount
union all select 'sales_order', entity_id from sales_order
union all select 'sales_order_address', entity_id from sales_order_address
union all select 'sales_order_item', item_id from sales_order_item
union all select 'eav_attribute', attribute_id from eav_attribute
union all select 'eav_attribute_option', option_id from option_elements
union all select 'eav_attribute_option_value', value_id from label_elements
union all select 'catalog_product_entity', entity_id from catalog_product_entity
union all select 'catalog_category_entity', entity_id from catalog_category_entity
union all select 'catalog_product_super_link', link_id from extract_product_super_link
union all select 'catalog_category_product', link_id from extract_category_product
union all select table_name, value_id from extract_attribute_values
