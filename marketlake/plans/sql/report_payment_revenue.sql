SELECT payment_type, count(*) AS payments, CAST(sum(payment_value) AS DECIMAL(38, 9)) AS revenue
FROM stg_order_payments GROUP BY payment_type
