-- Every step upwards from every category, with the ids passed from the top down.
with recursive walks(category_id, reached, next_id, passed) as (
    select entity_id, entity_id, parent_id, [entity_id] from catalog_category_entity
    union all
    select category_id, entity_id, parent_id, list_prepend(entity_id, passed)
    from walks
    join catalog_category_entity on entity_id = next_id
    where not list_contains(passed, entity_id)
)
select *, (len(passed) - 1)::int as hops from walks
