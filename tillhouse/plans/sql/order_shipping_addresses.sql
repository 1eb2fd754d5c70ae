select entity_id as order_id, address_id, postcode
from sales_order
left join shipping_addresses a on a.order_id = entity_id
