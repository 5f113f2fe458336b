-- Every order looked up anew for every day of the calendar.
SELECT day, order_status, count(*) AS open_orders,
       count(*) FILTER (order_estimated_delivery_date::DATE < day) AS overdue_orders,
       avg(day - order_purchase_timestamp::DATE) AS avg_age_days
FROM (
    SELECT day, h.*
    FROM (
        SELECT unnest(generate_series(min(updated_at_timestamp)::DATE, max(updated_at_timestamp)::DATE, INTERVAL 1 DAY))::DATE AS day
        FROM order_headers
    ) JOIN order_headers h ON h.updated_at_timestamp::DATE <= day
    QUALIFY row_number() OVER (
        PARTITION BY day, order_id
        ORDER BY updated_at_timestamp DESC, customer_id DESC NULLS LAST, order_status DESC NULLS LAST,
                 order_purchase_timestamp DESC NULLS LAST, order_approved_at DESC NULLS LAST,
                 order_delivered_carrier_date DESC NULLS LAST, order_delivered_customer_date DESC NULLS LAST,
                 order_estimated_delivery_date DESC NULLS LAST) = 1
)
WHERE order_status NOT IN ('delivered', 'canceled', 'unavailable')
GROUP BY day, order_status
