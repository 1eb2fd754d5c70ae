select *
from sold_lines line
where not exists (
    select 1
    from sales_order_item child
    where child.order_id = line.order_id and child.parent_item_id = line.item_id and child.item_id <> line.item_id
)
