with costed as (
    select order_id, sum(line_cost) as cost from goods_lines group by all having count(base_cost) = count(*)
)
select
    month, count(*) as order_count, count(cost) as costed_orders,
    coalesce(sum(subtotal) filter (cost is not null), 0) as costed_revenue, coalesce(sum(cost), 0) as cost_total,
    count(*) filter (cost > subtotal) as loss_orders, costed_revenue - cost_total as gross_margin,
    gross_margin::double / nullif(costed_revenue, 0)::double as margin_rate
from valid_orders
left join costed on order_id = entity_id
group by month
