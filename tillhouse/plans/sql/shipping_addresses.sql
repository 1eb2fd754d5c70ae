select parent_id as order_id, entity_id as address_id, region, city, postcode
from sales_order_address
where lower(address_type) = 'shipping'
