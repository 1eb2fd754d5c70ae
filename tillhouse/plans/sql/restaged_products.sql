select * from stg_products
