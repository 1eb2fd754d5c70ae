select count(*) as row_count from sales_order_item
