SELECT * FROM stg_order_items
