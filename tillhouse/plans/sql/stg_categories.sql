select
    entity_id as source_category_id, parent_id as source_parent_category_id, level, path,
    (
        select value from extract_category_varchar v
        where v.entity_id = c.entity_id and attribute_id = 42
        order by lower(value) desc nulls last, value desc limit 1
    ) as category_name
from catalog_category_entity c
