select entity_id, trim(region, ' ') as region, trim(city, ' ') as city from sales_order_address
