SELECT * FROM stg_order_reviews
