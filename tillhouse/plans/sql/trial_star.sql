select * from refresh_warehouse
