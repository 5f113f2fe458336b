SELECT customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state, valid_from,
       lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from) AS valid_to,
       lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from) IS NULL AS is_current
FROM (
    SELECT *, updated_at_timestamp AS valid_from,
           lag(row(customer_unique_id, customer_zip_code_prefix, customer_city, customer_state))
               OVER (PARTITION BY customer_id ORDER BY updated_at_timestamp) AS before,
           row_number() OVER (PARTITION BY customer_id ORDER BY updated_at_timestamp) AS n
    FROM (
        SELECT * FROM customers
        QUALIFY row_number() OVER (
            PARTITION BY customer_id, updated_at_timestamp
            ORDER BY customer_unique_id DESC NULLS LAST, customer_zip_code_prefix DESC NULLS LAST,
                     customer_city DESC NULLS LAST, customer_state DESC NULLS LAST) = 1
    )
)
WHERE n = 1 OR before IS DISTINCT FROM row(customer_unique_id, customer_zip_code_prefix, customer_city, customer_state)
