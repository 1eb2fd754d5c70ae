with ends as (
    select * from category_walks where not exists (select 1 from catalog_category_entity where entity_id = next_id)
),
truth as (
    select
        c.*, reached as root_id, hops as true_level, array_to_string(passed, '/') as true_path,
        (select count(*) from catalog_category_entity child where child.parent_id = c.entity_id) as true_children
    from catalog_category_entity c
    left join ends on category_id = entity_id
)
select
    entity_id as source_category_id, root_id, true_level, true_path, root_id is null as reaches_cycle, true_children,
    (level = true_level) is true as level_ok, (path = true_path) is true as path_ok,
    (children_count = true_children) is true as children_ok
from truth
