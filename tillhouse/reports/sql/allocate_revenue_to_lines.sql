with priced as (
    select
        item_id, order_id, product_id, greatest(line_units, 0)::bigint as units, price as list_price,
        (subtotal * 100)::hugeint as cents
    from goods_lines
    join valid_orders on entity_id = order_id
    left join (select distinct source_product_id, price from stg_products) on source_product_id = product_id
),
based as (
    select *, case
        when sum(units) over whole_order = 0 then 'equal'
        when min(coalesce(list_price, 0)) over whole_order > 0 then 'price'
        else 'units'
    end as basis
    from priced
    window whole_order as (partition by order_id)
),
weighed as (
    select *, case basis when 'equal' then 1 when 'price' then units * (list_price * 100)::hugeint else units end as part
    from based
),
shared as (
    select *, cents * part // sum(part) over whole_order as share, cents * part % sum(part) over whole_order as remainder
    from weighed
    window whole_order as (partition by order_id)
),
ranked as (
    select
        *, row_number() over (partition by order_id order by remainder desc, item_id)
            <= cents - sum(share) over (partition by order_id) as gets_cent
    from shared
)
select
    item_id as source_order_item_id, order_id as source_order_id, product_id as source_product_id, units, list_price,
    basis, ((share + gets_cent::int)::bigint * 0.01)::decimal(12, 2) as revenue
from ranked
