select * from stg_customers where customer_group_name is null
