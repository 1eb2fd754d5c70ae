select status, count(*) as row_count from sales_order group by status
