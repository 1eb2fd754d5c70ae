select * exclude (street) from sales_order_address
