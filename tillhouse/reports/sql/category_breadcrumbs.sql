select
    a.source_category_id, max(distance) as depth,
    string_agg(coalesce(category_name, ancestor_id::varchar), ' > ' order by distance desc) as breadcrumb
from category_ancestors a
join stg_categories named on named.source_category_id = ancestor_id
where a.source_category_id in (select source_category_id from category_tree_audit where not reaches_cycle)
group by all
