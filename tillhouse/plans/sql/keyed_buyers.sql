select customer_key, source_customer_id, parent_source_customer_id, account_type from dim_customers
