select * from run_extraction where table_name like 'sales_order%'
