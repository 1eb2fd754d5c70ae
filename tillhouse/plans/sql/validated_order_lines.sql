select * from extract_sales_order_item
