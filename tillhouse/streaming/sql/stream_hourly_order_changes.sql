select
    date_trunc('hour', changed_at) as hour_start, count(*) as change_count,
    count(*) filter (operation = 'insert') as insert_count,
    count(*) filter (operation = 'update') as update_count,
    count(*) filter (operation = 'delete') as delete_count
from (select distinct * from sales_order_change)
group by all
