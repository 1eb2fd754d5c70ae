select * from customer_subaccount
