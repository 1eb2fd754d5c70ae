select
    entity_id as source_product_id, sku,
    min(entity_id) over alike as first_product_id, count(*) over alike as product_count
from catalog_product_entity
where trim(sku, ' ') <> ''
window alike as (partition by lower(trim(sku, ' ')))
qualify product_count > 1
