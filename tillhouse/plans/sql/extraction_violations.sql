select table_name, column_name, 'missing_value' as rule, severity, null_count as row_count
from check_not_null
where null_count > 0
union all select table_name, column_name, violation, 'error', count(*) from check_column_domain group by all
union all select table_name, column_name, 'orphan', 'error', count(*) from check_foreign_key group by all
union all
select 'sales_order_item', 'product_id', 'orphan', 'warning', count(*)
from check_logical_foreign_key
having count(*) > 0
union all
select
    table_name,
    case
        when table_name = 'eav_attribute_option' then 'option_id'
        when table_name = 'eav_attribute_option_value' then 'value_id'
        when table_name = 'customer_address_entity' then 'entity_id'
    end,
    'repeated_key', 'error', sum(row_count - 1)::bigint
from check_primary_key
where key_value is not null
group by table_name
