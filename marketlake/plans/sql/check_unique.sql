SELECT 'order_headers' AS table_name, order_id AS key_value, count(*) AS occurrences FROM order_headers WHERE order_id IS NOT NULL GROUP BY 2 HAVING count(*) >= 2
UNION ALL SELECT 'order_items' AS table_name, order_id || '|' || CAST(order_item_id AS VARCHAR) AS key_value, count(*) AS occurrences FROM order_items WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL GROUP BY 2 HAVING count(*) >= 2
UNION ALL SELECT 'order_reviews' AS table_name, review_id AS key_value, count(*) AS occurrences FROM order_reviews WHERE review_id IS NOT NULL GROUP BY 2 HAVING count(*) >= 2
UNION ALL SELECT 'customers' AS table_name, customer_id AS key_value, count(*) AS occurrences FROM customers WHERE customer_id IS NOT NULL GROUP BY 2 HAVING count(*) >= 2
UNION ALL SELECT 'products' AS table_name, product_id AS key_value, count(*) AS occurrences FROM products WHERE product_id IS NOT NULL GROUP BY 2 HAVING count(*) >= 2
UNION ALL SELECT 'leads_qualified' AS table_name, mql_id AS key_value, count(*) AS occurrences FROM leads_qualified WHERE mql_id IS NOT NULL GROUP BY 2 HAVING count(*) >= 2
UNION ALL SELECT 'leads_closed' AS table_name, mql_id AS key_value, count(*) AS occurrences FROM leads_closed WHERE mql_id IS NOT NULL GROUP BY 2 HAVING count(*) >= 2
UNION ALL SELECT 'sellers' AS table_name, seller_id AS key_value, count(*) AS occurrences FROM sellers WHERE seller_id IS NOT NULL GROUP BY 2 HAVING count(*) >= 2
UNION ALL SELECT 'product_category_name_translation' AS table_name, product_category_name AS key_value, count(*) AS occurrences FROM product_category_name_translation WHERE product_category_name IS NOT NULL GROUP BY 2 HAVING count(*) >= 2
UNION ALL SELECT 'geolocation' AS table_name, CAST(geolocation_zip_code_prefix AS VARCHAR) AS key_value, count(*) AS occurrences FROM geolocation WHERE geolocation_zip_code_prefix IS NOT NULL GROUP BY 2 HAVING count(*) >= 2
