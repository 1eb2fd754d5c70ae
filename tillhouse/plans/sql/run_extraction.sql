select t.table_name, (select count(*) from raw_keys k where k.table_name = t.table_name) as row_count
from unnest([
    'customer_entity', 'customer_group', 'customer_address_entity', 'customer_subaccount',
    'sales_order', 'sales_order_address', 'sales_order_item',
    'eav_attribute', 'eav_attribute_option', 'eav_attribute_option_value',
    'catalog_product_entity', 'catalog_product_entity_varchar', 'catalog_product_entity_decimal',
    'catalog_product_entity_int', 'catalog_product_super_link',
    'catalog_category_entity', 'catalog_category_entity_varchar', 'catalog_category_product'
]) t(table_name)
