select count(*) as row_count from stg_customers
