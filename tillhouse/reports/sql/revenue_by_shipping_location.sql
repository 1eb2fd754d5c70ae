with places as (
    select order_id, nullif(lower(trim(columns(['region', 'city', 'postcode']), ' ')), '')
    from shipping_addresses
    qualify row_number() over (partition by order_id order by address_id) = 1
)
select
    (3 - grouping(region) - grouping(city) - grouping(postcode))::int as depth, region, city, postcode,
    count(*) as order_count, coalesce(sum(subtotal), 0) as revenue
from valid_orders
left join places on order_id = entity_id
group by rollup (region, city, postcode)
