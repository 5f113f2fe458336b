SELECT payment_type, count(*) AS payments, 100.0 * count(*) / sum(count(*)) OVER () AS share_pct
FROM stg_order_payments GROUP BY payment_type
