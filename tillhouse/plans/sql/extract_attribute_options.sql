select
    attribute_id, entity_type_id, attribute_code, frontend_label,
    o.option_id, o.sort_order, l.value_id, l.store_id, l.value
from eav_attribute a
left join lateral (select o from unnest(a.options) t(o) where o is not null) on true
left join lateral (select l from unnest(o.labels) t(l) where l is not null) on true
