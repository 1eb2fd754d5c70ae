with texts(table_name, row_id, column_name, written) as (
    unpivot (select 'customer_group' as t, * from customer_group) on customer_group_code
    union all unpivot (
        select 'customer_address_entity' as t, entity_id, region, city, postcode from extract_customer_address_entity
    ) on region, city, postcode
    union all unpivot (select 'sales_order' as t, entity_id, status, coupon_code, grand_total from sales_order)
        on status, coupon_code, grand_total
    union all unpivot (
        select 'sales_order_address' as t, entity_id, region, city, postcode, country_id, address_type
        from sales_order_address
    ) on region, city, postcode, country_id, address_type
    union all unpivot (select 'sales_order_item' as t, item_id, product_type, sku, name, supplier from sales_order_item)
        on product_type, sku, name, supplier
    union all unpivot (select 'catalog_product_entity' as t, entity_id, type_id, sku from catalog_product_entity)
        on type_id, sku
    union all unpivot (select 'eav_attribute' as t, attribute_id, attribute_code, frontend_label from eav_attribute)
        on attribute_code, frontend_label
    union all select 'catalog_category_entity', entity_id, 'path', path from catalog_category_entity
    union all select 'eav_attribute_option_value', value_id, 'value', value from label_elements
    union all select table_name, value_id, 'value', value_varchar from extract_attribute_values
),
amounts(table_name, row_id, column_name, amount) as (
    unpivot (select 'sales_order' as t, entity_id, subtotal, columns('_amount$') from sales_order)
        on subtotal, shipping_amount, shipping_tax_amount, discount_amount
    union all select source_table, value_id, 'value', value_decimal from catalog_entity_value
        where source_table = 'catalog_product_entity_decimal'
)
select table_name, column_name, row_id, 'too_long' as violation
from texts
where length(written) > case
    when column_name = 'postcode' then if(table_name = 'sales_order_address', 20, 10)
    when column_name = 'country_id' then 10
    when column_name in ('customer_group_code', 'status') then 32
    when column_name in ('address_type', 'product_type', 'type_id') then 50
    when column_name = 'sku' and table_name = 'catalog_product_entity' then 64
    else 255
end
union all
select table_name, column_name, row_id, 'out_of_range' from amounts where abs(amount) >= 9999999999.995
union all
select source_table, 'value', value_id, 'out_of_range'
from catalog_entity_value
where source_table = 'catalog_product_entity_int' and value_int not between -2147483648 and 2147483647
