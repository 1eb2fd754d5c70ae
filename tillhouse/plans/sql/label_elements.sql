select attribute_id, l.value_id, option_id, l.store_id, l.value
from (select attribute_id, option_id, unnest(labels) as l from option_elements)
where l is not null
