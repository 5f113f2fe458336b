SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at_timestamp DESC, customer_id DESC NULLS LAST, order_status DESC NULLS LAST, order_purchase_timestamp DESC NULLS LAST, order_approved_at DESC NULLS LAST, order_delivered_carrier_date DESC NULLS LAST, order_delivered_customer_date DESC NULLS LAST, order_estimated_delivery_date DESC NULLS LAST) AS rn
    FROM src_orders WHERE updated_at_timestamp >= TIMESTAMP '2025-08-22 00:00:00'
                      AND updated_at_timestamp < TIMESTAMP '2025-08-27 00:00:00'
) WHERE rn = 1
