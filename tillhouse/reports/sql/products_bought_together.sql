with members as (
    select *, count(*) over (partition by product_id) as orders
    from (select distinct order_id, product_id from sales_order_item where parent_item_id is null)
    where product_id is not null
)
select
    a.product_id as product_a, b.product_id as product_b, count(*) as pair_orders,
    a.orders as orders_a, b.orders as orders_b,
    count(*) / a.orders as confidence_a, count(*) / b.orders as confidence_b,
    count(*) * (select count(distinct order_id) from members) / (a.orders * b.orders) as lift
from members a
join members b on a.order_id = b.order_id and a.product_id < b.product_id
group by a.product_id, b.product_id, a.orders, b.orders
having count(*) >= 3
