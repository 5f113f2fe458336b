WITH versions AS (
    SELECT DISTINCT * FROM src_orders WHERE updated_at_timestamp IS NOT NULL
), ordered AS (
    SELECT *,
           lag(order_status) OVER w AS from_status,
           row_number() OVER w AS rn
    FROM versions
    WINDOW w AS (PARTITION BY order_id
                 ORDER BY updated_at_timestamp, customer_id NULLS FIRST, order_status NULLS FIRST,
                          order_purchase_timestamp NULLS FIRST, order_approved_at NULLS FIRST,
                          order_delivered_carrier_date NULLS FIRST, order_delivered_customer_date NULLS FIRST,
                          order_estimated_delivery_date NULLS FIRST)
)
SELECT CAST(updated_at_timestamp AS DATE) AS day, from_status, order_status AS to_status, count(*) AS transitions
FROM ordered
WHERE rn = 1 OR from_status IS DISTINCT FROM order_status
GROUP BY ALL
