select * from customer_group
