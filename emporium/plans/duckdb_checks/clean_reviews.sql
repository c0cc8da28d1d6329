-- The latest review of each order (a null answer time counts as latest, ties to the greatest id).
SELECT review_id, order_id, CAST(review_score AS INTEGER) AS review_score, review_comment_title,
       review_comment_message, CAST(review_creation_date AS TIMESTAMP) AS review_creation_date,
       CAST(review_answer_timestamp AS TIMESTAMP) AS review_answer_timestamp,
       review_comment_title IS NOT NULL OR review_comment_message IS NOT NULL AS has_comment
FROM (SELECT *, row_number() OVER (
          PARTITION BY order_id
          ORDER BY CAST(review_answer_timestamp AS TIMESTAMP) DESC NULLS FIRST, review_id DESC) AS rn
      FROM raw_order_reviews)
WHERE rn = 1
