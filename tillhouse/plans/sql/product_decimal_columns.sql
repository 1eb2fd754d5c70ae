select
    entity_id,
    max(value) filter (attribute_id = 74) as price,
    max(value) filter (attribute_id = 78) as cost,
    max(value) filter (attribute_id = 79) as weight,
    max(value) filter (attribute_id = 189) as shipping_cost
from extract_product_decimal
where attribute_id in (74, 78, 79, 189)
group by entity_id
