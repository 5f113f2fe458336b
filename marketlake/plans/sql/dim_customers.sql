SELECT * FROM dim_customers
