select
    nullif(lower(trim(a.city, ' ')), '') as city, lower(trim(a.postcode, ' ')) as postcode,
    count(distinct customer_id) + bool_or(customer_id is null)::int as buyer_count, count(*) as address_count
from shipping_addresses a
join sales_order on entity_id = order_id
where trim(a.postcode, ' ') <> ''
group by 1, 2
having buyer_count < 5
