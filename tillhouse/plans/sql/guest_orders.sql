select * from extract_sales_order where customer_id is null
