SELECT order_id, order_status, goods, paid,
       CAST(paid - goods AS DECIMAL(38, 9)) AS difference,
       CASE WHEN paid IS NULL THEN 'unpaid' WHEN goods IS NULL THEN 'no_items' ELSE 'mismatch' END AS issue
FROM (
    SELECT order_id, order_status,
           CASE WHEN total_items > 0
                THEN CAST(coalesce(total_item_value, 0) + coalesce(total_freight_value, 0) AS DECIMAL(38, 9)) END
               AS goods,
           total_payment_value AS paid
    FROM int_orders_consolidated_exact
)
WHERE (goods IS NOT NULL OR paid IS NOT NULL)
  AND (paid IS NULL OR goods IS NULL OR abs(paid - goods) > 0.01)
