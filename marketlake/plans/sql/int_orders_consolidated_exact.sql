SELECT * FROM int_orders_consolidated_exact
