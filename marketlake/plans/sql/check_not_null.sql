SELECT 'order_headers' AS table_name, c.column_name, c.null_rows, (SELECT count(*) FROM order_headers) AS total_rows
FROM (SELECT unnest([
        {'column_name': 'customer_id', 'null_rows': (SELECT count(*) FROM order_headers WHERE customer_id IS NULL)},
        {'column_name': 'order_approved_at', 'null_rows': (SELECT count(*) FROM order_headers WHERE order_approved_at IS NULL)},
        {'column_name': 'order_delivered_customer_date', 'null_rows': (SELECT count(*) FROM order_headers WHERE order_delivered_customer_date IS NULL)},
        {'column_name': 'order_estimated_delivery_date', 'null_rows': (SELECT count(*) FROM order_headers WHERE order_estimated_delivery_date IS NULL)},
        {'column_name': 'updated_at_timestamp', 'null_rows': (SELECT count(*) FROM order_headers WHERE updated_at_timestamp IS NULL)}
     ], recursive := true)) c
UNION ALL SELECT 'order_items', 'price', count(*) FILTER (WHERE price IS NULL), count(*) FROM order_items
UNION ALL SELECT 'order_items', 'freight_value', count(*) FILTER (WHERE freight_value IS NULL), count(*) FROM order_items
UNION ALL SELECT 'order_reviews', 'review_comment_message', count(*) FILTER (WHERE review_comment_message IS NULL), count(*) FROM order_reviews
UNION ALL SELECT 'order_reviews', 'review_answer_timestamp', count(*) FILTER (WHERE review_answer_timestamp IS NULL), count(*) FROM order_reviews
UNION ALL SELECT 'customers', 'customer_zip_code_prefix', count(*) FILTER (WHERE customer_zip_code_prefix IS NULL), count(*) FROM customers
UNION ALL SELECT 'products', 'product_category_name', count(*) FILTER (WHERE product_category_name IS NULL), count(*) FROM products
UNION ALL SELECT 'products', 'product_weight_g', count(*) FILTER (WHERE product_weight_g IS NULL), count(*) FROM products
UNION ALL SELECT 'leads_qualified', 'origin', count(*) FILTER (WHERE origin IS NULL), count(*) FROM leads_qualified
UNION ALL SELECT 'leads_closed', 'seller_id', count(*) FILTER (WHERE seller_id IS NULL), count(*) FROM leads_closed
UNION ALL SELECT 'leads_closed', 'business_segment', count(*) FILTER (WHERE business_segment IS NULL), count(*) FROM leads_closed
UNION ALL SELECT 'leads_closed', 'lead_type', count(*) FILTER (WHERE lead_type IS NULL), count(*) FROM leads_closed
