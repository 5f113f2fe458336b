SELECT * FROM int_customer_geolocation
