select account_type, count(*) as row_count from stg_customers group by all
