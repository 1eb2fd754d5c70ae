select item_id, order_id, product_id, sku, name
from sales_order_item
where product_id is not null and product_id not in (select entity_id from catalog_product_entity)
