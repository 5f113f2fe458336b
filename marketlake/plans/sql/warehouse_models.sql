-- Reference definitions of the landing tables and warehouse models in plain SQL
-- (DuckDB dialect), over views named after the raw source tables. Each query's
-- reference SQL is this CTE list followed by the query's own SELECT. The
-- definitions are written the direct way: window ranking for current rows,
-- join-then-group for the fan-out totals, so they check the Spark plans
-- independently.
src_orders AS (
    SELECT order_id, customer_id, order_status,
           timezone('UTC', order_purchase_timestamp) AS order_purchase_timestamp,
           timezone('UTC', order_approved_at) AS order_approved_at,
           timezone('UTC', order_delivered_carrier_date) AS order_delivered_carrier_date,
           timezone('UTC', order_delivered_customer_date) AS order_delivered_customer_date,
           timezone('UTC', order_estimated_delivery_date) AS order_estimated_delivery_date,
           timezone('UTC', updated_at_timestamp) AS updated_at_timestamp
    FROM order_headers
),
src_items AS (
    SELECT order_id, order_item_id, product_id, seller_id,
           timezone('UTC', shipping_limit_date) AS shipping_limit_date, price, freight_value,
           timezone('UTC', updated_at_timestamp) AS updated_at_timestamp
    FROM order_items
),
src_reviews AS (
    SELECT review_id, order_id, review_score, review_comment_title, review_comment_message,
           timezone('UTC', review_creation_date) AS review_creation_date,
           timezone('UTC', review_answer_timestamp) AS review_answer_timestamp,
           timezone('UTC', updated_at_timestamp) AS updated_at_timestamp
    FROM order_reviews
),
src_customers AS (
    SELECT customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state,
           timezone('UTC', updated_at_timestamp) AS updated_at_timestamp
    FROM customers
),
src_geolocation AS (
    SELECT geolocation_zip_code_prefix, geolocation_lat, geolocation_lng, geolocation_city, geolocation_state,
           timezone('UTC', updated_at_timestamp) AS updated_at_timestamp
    FROM geolocation
),
src_products AS (
    SELECT product_id, product_category_name, product_name_lenght, product_description_lenght,
           product_photos_qty, product_weight_g, product_length_cm, product_height_cm, product_width_cm,
           timezone('UTC', updated_at_timestamp) AS updated_at_timestamp
    FROM products
),
src_translation AS (
    SELECT product_category_name, product_category_name_english,
           timezone('UTC', updated_at_timestamp) AS updated_at_timestamp
    FROM product_category_name_translation
),
src_leads_qualified AS (
    SELECT mql_id, first_contact_date, landing_page_id, origin,
           timezone('UTC', updated_at_timestamp) AS updated_at_timestamp
    FROM leads_qualified
),
src_leads_closed AS (
    SELECT mql_id, seller_id, sdr_id, sr_id, timezone('UTC', won_date) AS won_date, business_segment,
           lead_type, lead_behaviour_profile, declared_monthly_revenue,
           timezone('UTC', updated_at_timestamp) AS updated_at_timestamp
    FROM leads_closed
),
land_orders AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY order_id
            ORDER BY updated_at_timestamp DESC, customer_id DESC NULLS LAST, order_status DESC NULLS LAST,
                     order_purchase_timestamp DESC NULLS LAST, order_approved_at DESC NULLS LAST,
                     order_delivered_carrier_date DESC NULLS LAST, order_delivered_customer_date DESC NULLS LAST,
                     order_estimated_delivery_date DESC NULLS LAST) AS rn
        FROM src_orders WHERE updated_at_timestamp IS NOT NULL
    ) WHERE rn = 1
),
land_items AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY order_id, order_item_id
            ORDER BY updated_at_timestamp DESC, product_id DESC NULLS LAST, seller_id DESC NULLS LAST,
                     shipping_limit_date DESC NULLS LAST, price DESC NULLS LAST, freight_value DESC NULLS LAST) AS rn
        FROM src_items WHERE updated_at_timestamp IS NOT NULL
    ) WHERE rn = 1
),
land_reviews AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY review_id
            ORDER BY updated_at_timestamp DESC, order_id DESC NULLS LAST, review_score DESC NULLS LAST,
                     review_comment_title DESC NULLS LAST, review_comment_message DESC NULLS LAST,
                     review_creation_date DESC NULLS LAST, review_answer_timestamp DESC NULLS LAST) AS rn
        FROM src_reviews WHERE updated_at_timestamp IS NOT NULL
    ) WHERE rn = 1
),
land_customers AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY customer_id
            ORDER BY updated_at_timestamp DESC, customer_unique_id DESC NULLS LAST,
                     customer_zip_code_prefix DESC NULLS LAST, customer_city DESC NULLS LAST,
                     customer_state DESC NULLS LAST) AS rn
        FROM src_customers WHERE updated_at_timestamp IS NOT NULL
    ) WHERE rn = 1
),
land_geolocation AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY geolocation_zip_code_prefix
            ORDER BY updated_at_timestamp DESC, geolocation_lat DESC NULLS LAST, geolocation_lng DESC NULLS LAST,
                     geolocation_city DESC NULLS LAST, geolocation_state DESC NULLS LAST) AS rn
        FROM src_geolocation WHERE updated_at_timestamp IS NOT NULL
    ) WHERE rn = 1
),
land_products AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY product_id
            ORDER BY updated_at_timestamp DESC, product_category_name DESC NULLS LAST,
                     product_name_lenght DESC NULLS LAST, product_description_lenght DESC NULLS LAST,
                     product_photos_qty DESC NULLS LAST, product_weight_g DESC NULLS LAST,
                     product_length_cm DESC NULLS LAST, product_height_cm DESC NULLS LAST,
                     product_width_cm DESC NULLS LAST) AS rn
        FROM src_products WHERE updated_at_timestamp IS NOT NULL
    ) WHERE rn = 1
),
land_translation AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY product_category_name
            ORDER BY updated_at_timestamp DESC, product_category_name_english DESC NULLS LAST) AS rn
        FROM src_translation WHERE updated_at_timestamp IS NOT NULL
    ) WHERE rn = 1
),
land_leads_qualified AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY mql_id
            ORDER BY updated_at_timestamp DESC, first_contact_date DESC NULLS LAST,
                     landing_page_id DESC NULLS LAST, origin DESC NULLS LAST) AS rn
        FROM src_leads_qualified WHERE updated_at_timestamp IS NOT NULL
    ) WHERE rn = 1
),
land_leads_closed AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY mql_id
            ORDER BY updated_at_timestamp DESC, seller_id DESC NULLS LAST, sdr_id DESC NULLS LAST,
                     sr_id DESC NULLS LAST, won_date DESC NULLS LAST, business_segment DESC NULLS LAST,
                     lead_type DESC NULLS LAST, lead_behaviour_profile DESC NULLS LAST,
                     declared_monthly_revenue DESC NULLS LAST) AS rn
        FROM src_leads_closed WHERE updated_at_timestamp IS NOT NULL
    ) WHERE rn = 1
),
stg_orders AS (
    SELECT order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at,
           CAST(order_delivered_carrier_date AS DATE) AS order_delivered_carrier_date,
           CAST(order_delivered_customer_date AS DATE) AS order_delivered_customer_date,
           CAST(order_estimated_delivery_date AS DATE) AS order_estimated_delivery_date,
           updated_at_timestamp
    FROM land_orders
),
stg_order_items AS (
    SELECT order_id, order_item_id, product_id, seller_id, shipping_limit_date,
           CAST(price AS DECIMAL(28, 9)) AS price, CAST(freight_value AS DECIMAL(28, 9)) AS freight_value,
           updated_at_timestamp
    FROM land_items
),
stg_order_payments AS (
    SELECT order_id, payment_sequential, payment_type,
           CAST(round(payment_installments) AS BIGINT) AS payment_installments,
           CAST(payment_value AS DECIMAL(28, 9)) AS payment_value
    FROM order_payments
),
stg_order_reviews AS (
    SELECT review_id, order_id, CAST(round(review_score) AS BIGINT) AS review_score, review_comment_title,
           review_comment_message, review_creation_date, review_answer_timestamp, updated_at_timestamp
    FROM land_reviews
),
stg_customers AS (
    SELECT customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state,
           updated_at_timestamp
    FROM land_customers
),
stg_geolocation AS (
    SELECT geolocation_zip_code_prefix, geolocation_lat AS latitude, geolocation_lng AS longitude,
           geolocation_city AS city, geolocation_state AS state, updated_at_timestamp
    FROM land_geolocation
),
stg_products AS (
    SELECT product_id, product_category_name, product_name_lenght AS product_name_length,
           product_description_lenght AS product_description_length, product_photos_qty,
           CAST(product_weight_g AS DECIMAL(28, 9)) AS product_weight_g,
           CAST(product_length_cm AS DECIMAL(28, 9)) AS product_length_cm,
           CAST(product_height_cm AS DECIMAL(28, 9)) AS product_height_cm,
           CAST(product_width_cm AS DECIMAL(28, 9)) AS product_width_cm,
           updated_at_timestamp
    FROM land_products
),
stg_category_translation AS (
    SELECT product_category_name, product_category_name_english, updated_at_timestamp FROM land_translation
),
stg_sellers AS (
    SELECT seller_id, seller_zip_code_prefix, seller_city, seller_state FROM sellers
),
stg_leads_qualified AS (
    SELECT mql_id, CAST(first_contact_date AS DATE) AS first_contact_date, landing_page_id, origin,
           updated_at_timestamp
    FROM land_leads_qualified
),
stg_leads_closed AS (
    SELECT mql_id, seller_id, CAST(won_date AS DATE) AS won_date, business_segment, lead_type,
           declared_monthly_revenue, updated_at_timestamp
    FROM land_leads_closed
),
int_geolocation_deduplicated AS (
    SELECT geolocation_zip_code_prefix, max(latitude) AS latitude, max(longitude) AS longitude,
           max(city) AS city, max(state) AS state
    FROM stg_geolocation GROUP BY geolocation_zip_code_prefix
),
int_customer_geolocation AS (
    SELECT c.customer_id, c.customer_unique_id, c.customer_zip_code_prefix, c.customer_city, c.customer_state,
           g.latitude, g.longitude, g.city, g.state, c.updated_at_timestamp
    FROM stg_customers c
    LEFT JOIN int_geolocation_deduplicated g ON c.customer_zip_code_prefix = g.geolocation_zip_code_prefix
),
int_product_with_translation AS (
    SELECT p.product_id, p.product_category_name, t.product_category_name_english, p.product_name_length,
           p.product_description_length, p.product_photos_qty, p.product_weight_g, p.product_length_cm,
           p.product_height_cm, p.product_width_cm, p.updated_at_timestamp
    FROM stg_products p
    LEFT JOIN stg_category_translation t ON p.product_category_name = t.product_category_name
),
int_orders_consolidated_exact AS (
    SELECT o.order_id, o.customer_id, o.order_status, o.order_purchase_timestamp, o.order_approved_at,
           o.order_delivered_carrier_date, o.order_delivered_customer_date, o.order_estimated_delivery_date,
           o.updated_at_timestamp,
           (SELECT CAST(sum(price) AS DECIMAL(38, 9)) FROM stg_order_items x WHERE x.order_id = o.order_id)
               AS total_item_value,
           (SELECT CAST(sum(freight_value) AS DECIMAL(38, 9)) FROM stg_order_items x WHERE x.order_id = o.order_id)
               AS total_freight_value,
           (SELECT count(order_item_id) FROM stg_order_items x WHERE x.order_id = o.order_id) AS total_items,
           (SELECT count(DISTINCT product_id) FROM stg_order_items x WHERE x.order_id = o.order_id)
               AS distinct_products,
           (SELECT CAST(sum(payment_value) AS DECIMAL(38, 9)) FROM stg_order_payments x WHERE x.order_id = o.order_id)
               AS total_payment_value,
           (SELECT count(payment_sequential) FROM stg_order_payments x WHERE x.order_id = o.order_id)
               AS total_payments,
           (SELECT max(payment_type) FROM stg_order_payments x WHERE x.order_id = o.order_id)
               AS primary_payment_type,
           (SELECT avg(review_score) FROM stg_order_reviews x WHERE x.order_id = o.order_id)
               AS average_review_score
    FROM stg_orders o
),
dim_customers AS (
    SELECT customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state,
           latitude, longitude, updated_at_timestamp
    FROM int_customer_geolocation
),
dim_products AS (
    SELECT * FROM int_product_with_translation
),
dim_sellers AS (
    SELECT s.seller_id, s.seller_zip_code_prefix, s.seller_city, s.seller_state, g.latitude, g.longitude
    FROM stg_sellers s
    LEFT JOIN int_geolocation_deduplicated g
        ON CAST(s.seller_zip_code_prefix AS BIGINT) = CAST(g.geolocation_zip_code_prefix AS BIGINT)
),
dim_leads AS (
    SELECT q.mql_id, q.first_contact_date, q.landing_page_id, q.origin, c.seller_id, c.won_date,
           c.business_segment, c.declared_monthly_revenue, q.updated_at_timestamp
    FROM stg_leads_qualified q
    LEFT JOIN stg_leads_closed c ON q.mql_id = c.mql_id
)
