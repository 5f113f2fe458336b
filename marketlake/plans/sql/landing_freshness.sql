SELECT 'order_headers' AS table_name, count(*) AS total_rows,
       count(*) FILTER (WHERE updated_at_timestamp IS NULL) AS unstamped_rows,
       (SELECT count(*) FROM land_orders) AS current_keys,
       min(updated_at_timestamp) AS first_update, max(updated_at_timestamp) AS last_update,
       count(*) FILTER (WHERE updated_at_timestamp >= TIMESTAMP '2025-08-26 00:00:00'
                          AND updated_at_timestamp < TIMESTAMP '2025-08-27 00:00:00') AS rows_last_day
FROM src_orders
UNION ALL
SELECT 'order_items' AS table_name, count(*) AS total_rows,
       count(*) FILTER (WHERE updated_at_timestamp IS NULL) AS unstamped_rows,
       (SELECT count(*) FROM land_items) AS current_keys,
       min(updated_at_timestamp) AS first_update, max(updated_at_timestamp) AS last_update,
       count(*) FILTER (WHERE updated_at_timestamp >= TIMESTAMP '2025-08-26 00:00:00'
                          AND updated_at_timestamp < TIMESTAMP '2025-08-27 00:00:00') AS rows_last_day
FROM src_items
UNION ALL
SELECT 'order_reviews' AS table_name, count(*) AS total_rows,
       count(*) FILTER (WHERE updated_at_timestamp IS NULL) AS unstamped_rows,
       (SELECT count(*) FROM land_reviews) AS current_keys,
       min(updated_at_timestamp) AS first_update, max(updated_at_timestamp) AS last_update,
       count(*) FILTER (WHERE updated_at_timestamp >= TIMESTAMP '2025-08-26 00:00:00'
                          AND updated_at_timestamp < TIMESTAMP '2025-08-27 00:00:00') AS rows_last_day
FROM src_reviews
UNION ALL
SELECT 'products' AS table_name, count(*) AS total_rows,
       count(*) FILTER (WHERE updated_at_timestamp IS NULL) AS unstamped_rows,
       (SELECT count(*) FROM land_products) AS current_keys,
       min(updated_at_timestamp) AS first_update, max(updated_at_timestamp) AS last_update,
       count(*) FILTER (WHERE updated_at_timestamp >= TIMESTAMP '2025-08-26 00:00:00'
                          AND updated_at_timestamp < TIMESTAMP '2025-08-27 00:00:00') AS rows_last_day
FROM src_products
UNION ALL
SELECT 'product_category_name_translation' AS table_name, count(*) AS total_rows,
       count(*) FILTER (WHERE updated_at_timestamp IS NULL) AS unstamped_rows,
       (SELECT count(*) FROM land_translation) AS current_keys,
       min(updated_at_timestamp) AS first_update, max(updated_at_timestamp) AS last_update,
       count(*) FILTER (WHERE updated_at_timestamp >= TIMESTAMP '2025-08-26 00:00:00'
                          AND updated_at_timestamp < TIMESTAMP '2025-08-27 00:00:00') AS rows_last_day
FROM src_translation
UNION ALL
SELECT 'customers' AS table_name, count(*) AS total_rows,
       count(*) FILTER (WHERE updated_at_timestamp IS NULL) AS unstamped_rows,
       (SELECT count(*) FROM land_customers) AS current_keys,
       min(updated_at_timestamp) AS first_update, max(updated_at_timestamp) AS last_update,
       count(*) FILTER (WHERE updated_at_timestamp >= TIMESTAMP '2025-08-26 00:00:00'
                          AND updated_at_timestamp < TIMESTAMP '2025-08-27 00:00:00') AS rows_last_day
FROM src_customers
UNION ALL
SELECT 'geolocation' AS table_name, count(*) AS total_rows,
       count(*) FILTER (WHERE updated_at_timestamp IS NULL) AS unstamped_rows,
       (SELECT count(*) FROM land_geolocation) AS current_keys,
       min(updated_at_timestamp) AS first_update, max(updated_at_timestamp) AS last_update,
       count(*) FILTER (WHERE updated_at_timestamp >= TIMESTAMP '2025-08-26 00:00:00'
                          AND updated_at_timestamp < TIMESTAMP '2025-08-27 00:00:00') AS rows_last_day
FROM src_geolocation
UNION ALL
SELECT 'leads_qualified' AS table_name, count(*) AS total_rows,
       count(*) FILTER (WHERE updated_at_timestamp IS NULL) AS unstamped_rows,
       (SELECT count(*) FROM land_leads_qualified) AS current_keys,
       min(updated_at_timestamp) AS first_update, max(updated_at_timestamp) AS last_update,
       count(*) FILTER (WHERE updated_at_timestamp >= TIMESTAMP '2025-08-26 00:00:00'
                          AND updated_at_timestamp < TIMESTAMP '2025-08-27 00:00:00') AS rows_last_day
FROM src_leads_qualified
UNION ALL
SELECT 'leads_closed' AS table_name, count(*) AS total_rows,
       count(*) FILTER (WHERE updated_at_timestamp IS NULL) AS unstamped_rows,
       (SELECT count(*) FROM land_leads_closed) AS current_keys,
       min(updated_at_timestamp) AS first_update, max(updated_at_timestamp) AS last_update,
       count(*) FILTER (WHERE updated_at_timestamp >= TIMESTAMP '2025-08-26 00:00:00'
                          AND updated_at_timestamp < TIMESTAMP '2025-08-27 00:00:00') AS rows_last_day
FROM src_leads_closed
