select * from sales_order where entity_id not in (select entity_id from sales_order_change)
union all by name
select * exclude (change_id, operation, changed_at) from deciding_changes where operation <> 'delete'
