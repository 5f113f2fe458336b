SELECT CAST(date_trunc('month', review_creation_date) AS DATE) AS month, count(*) AS reviews,
       count(review_answer_timestamp) AS answered,
       avg(epoch_us(review_answer_timestamp) - epoch_us(review_creation_date)) / 3600000000.0 AS avg_answer_hours,
       count(*) FILTER (WHERE regexp_matches(review_comment_message, '[^\s]')) AS with_comment
FROM stg_order_reviews GROUP BY 1
