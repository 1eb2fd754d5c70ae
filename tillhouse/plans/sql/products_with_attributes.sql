select
    entity_id, sku, type_id as product_type,
    (
        select value from extract_product_varchar v
        where v.entity_id = p.entity_id and attribute_id = 70 and store_id = 0
        order by lower(value) desc nulls last, value desc limit 1
    ) as product_name,
    price, cost, weight, shipping_cost,
    (select max(value) from extract_product_int v where v.entity_id = p.entity_id and attribute_id = 174) as supplier_id
from catalog_product_entity p
left join product_decimal_columns using (entity_id)
