with findings as (
    select table_name, row_id, violation as reason, if(violation = 'too_long', 1, 2) as priority
    from check_column_domain
    union all select table_name, row_id, 'orphan', 3 from check_foreign_key
    union all select 'sales_order_address', entity_id, 'orphan', 3 from sales_order_address where parent_id is null
),
rejected_orders as (select row_id from findings where table_name = 'sales_order')
select table_name, row_id, arg_min(reason, priority) as reason
from (
    select * from findings where table_name like 'sales_order%'
    union all select 'sales_order_address', entity_id, 'parent_rejected', 4 from sales_order_address
        where parent_id in (select row_id from rejected_orders)
    union all select 'sales_order_item', item_id, 'parent_rejected', 4 from sales_order_item
        where order_id in (select row_id from rejected_orders)
)
group by all
