SELECT * FROM src_orders
WHERE updated_at_timestamp >= TIMESTAMP '2025-08-26 00:00:00' AND updated_at_timestamp < TIMESTAMP '2025-08-27 00:00:00'
