with compared as (
    select
        entity_id as source_order_id, total_qty_ordered::decimal(38, 4) as header_qty,
        coalesce(sum(qty_ordered), 0) as line_qty, count(item_id) as line_count
    from sales_order
    left join sales_order_item on order_id = entity_id and parent_item_id is null
    group by all
)
select
    *,
    case
        when line_count = 0 then 'no_lines'
        when header_qty is null then 'no_header_qty'
        when header_qty <> line_qty then 'differs'
    end as problem
from compared
where problem is not null
