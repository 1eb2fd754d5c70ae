select * from fact_orders
