select distinct
    entity_id as source_product_id, sku, product_type, parent_id as source_parent_product_id,
    product_name, price, cost, weight, shipping_cost, supplier_id
from products_with_attributes
left join extract_product_super_link on product_id = entity_id
