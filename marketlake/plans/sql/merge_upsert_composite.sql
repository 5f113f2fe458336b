WITH tgt AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id, order_item_id ORDER BY updated_at_timestamp DESC, product_id DESC NULLS LAST, seller_id DESC NULLS LAST, shipping_limit_date DESC NULLS LAST, price DESC NULLS LAST, freight_value DESC NULLS LAST) AS rn
        FROM src_items WHERE updated_at_timestamp < TIMESTAMP '2025-08-26 00:00:00'
    ) WHERE rn = 1
), bat AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id, order_item_id ORDER BY updated_at_timestamp DESC, product_id DESC NULLS LAST, seller_id DESC NULLS LAST, shipping_limit_date DESC NULLS LAST, price DESC NULLS LAST, freight_value DESC NULLS LAST) AS rn
        FROM src_items WHERE updated_at_timestamp >= TIMESTAMP '2025-08-26 00:00:00'
                     AND updated_at_timestamp < TIMESTAMP '2025-08-27 00:00:00'
    ) WHERE rn = 1
)
SELECT t.* FROM tgt t WHERE NOT EXISTS (SELECT 1 FROM bat b WHERE t.order_id = b.order_id AND t.order_item_id = b.order_item_id)
UNION ALL
SELECT * FROM bat
