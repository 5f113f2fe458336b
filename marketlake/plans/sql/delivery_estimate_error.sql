SELECT coalesce(c.customer_state, 'unknown') AS state, count(*) AS delivered_orders,
       avg(date_diff('day', o.order_estimated_delivery_date, o.order_delivered_customer_date)) AS avg_error_days,
       count(*) FILTER (WHERE date_diff('day', o.order_estimated_delivery_date, o.order_delivered_customer_date) > 7)
           AS late_over_week,
       count(*) FILTER (WHERE date_diff('day', o.order_estimated_delivery_date, o.order_delivered_customer_date) < -7)
           AS early_over_week
FROM int_orders_consolidated_exact o
LEFT JOIN dim_customers c ON o.customer_id = c.customer_id
WHERE o.order_delivered_customer_date IS NOT NULL AND o.order_estimated_delivery_date IS NOT NULL
GROUP BY 1
