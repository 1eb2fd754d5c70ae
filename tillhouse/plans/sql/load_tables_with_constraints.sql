-- A row with a null or repeated key is at fault anyway, so every other finding can name its row by the key.
with faulty(table_name, key_value) as (
    select table_name, key_value from check_primary_key
    union select table_name, row_id from check_foreign_key
    union select table_name, row_id from check_column_domain
    union select 'customer_entity', entity_id from customer_entity where group_id is null
    union select 'customer_group', customer_group_id from customer_group where customer_group_code is null
    union select 'sales_order_address', entity_id from sales_order_address where parent_id is null
    union select 'catalog_product_super_link', link_id from extract_product_super_link where parent_id is null
    union select 'catalog_category_product', link_id from extract_category_product where category_id is null
    union select 'eav_attribute_option_value', value_id from extract_eav_attribute_option_value
        where option_id is null or store_id is null
),
warned(table_name) as (
    select 'sales_order' from sales_order where shipping_address_id is null
    union all select 'sales_order_address' from sales_order_address where customer_address_id is null
    union all select 'sales_order_item' from check_logical_foreign_key
),
errors as (
    select k.table_name, count(*) as error_rows
    from raw_keys k
    join faulty f on f.table_name = k.table_name and f.key_value is not distinct from k.key_value
    group by all
)
select
    table_name, error_rows is null as accepted, coalesce(error_rows, 0) as error_rows,
    (select count(*) from warned where warned.table_name = loaded.table_name) as warning_rows, row_count
from run_extraction loaded
left join errors using (table_name)
