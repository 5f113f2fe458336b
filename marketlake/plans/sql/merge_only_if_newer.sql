SELECT * FROM land_orders
