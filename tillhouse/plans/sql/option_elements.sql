select attribute_id, o.option_id, o.sort_order, o.labels
from (select attribute_id, unnest(options) as o from eav_attribute)
where o is not null
