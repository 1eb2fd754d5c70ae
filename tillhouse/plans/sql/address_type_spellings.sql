select max(a.address_type) as address_type, count(*) as row_count, lower(a.address_type) = 'shipping' as is_shipping
from sales_order_address a
group by lower(a.address_type)
