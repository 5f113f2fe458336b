SELECT CAST(order_purchase_timestamp AS DATE) AS purchase_date, count(DISTINCT order_id) AS orders,
       count(DISTINCT customer_id) AS customers
FROM src_orders GROUP BY 1
