WITH tgt AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY updated_at_timestamp DESC, order_id DESC NULLS LAST, review_score DESC NULLS LAST, review_comment_title DESC NULLS LAST, review_comment_message DESC NULLS LAST, review_creation_date DESC NULLS LAST, review_answer_timestamp DESC NULLS LAST) AS rn
        FROM src_reviews WHERE updated_at_timestamp < TIMESTAMP '2025-08-26 00:00:00'
    ) WHERE rn = 1
), bat AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY updated_at_timestamp DESC, order_id DESC NULLS LAST, review_score DESC NULLS LAST, review_comment_title DESC NULLS LAST, review_comment_message DESC NULLS LAST, review_creation_date DESC NULLS LAST, review_answer_timestamp DESC NULLS LAST) AS rn
        FROM src_reviews WHERE updated_at_timestamp >= TIMESTAMP '2025-08-26 00:00:00'
                     AND updated_at_timestamp < TIMESTAMP '2025-08-27 00:00:00'
    ) WHERE rn = 1
)
SELECT t.* FROM tgt t WHERE NOT EXISTS (SELECT 1 FROM bat b WHERE t.review_id = b.review_id)
UNION ALL
SELECT * FROM bat
