-- Orders with several review rows, their distinct reviews and scores, and review-id sharing.
WITH per_order AS (
    SELECT order_id, count(*) AS review_rows, count(DISTINCT review_id) AS distinct_reviews,
           count(DISTINCT review_score) AS distinct_scores
    FROM raw_order_reviews GROUP BY order_id HAVING count(*) > 1
),
sharing AS (
    SELECT review_id, count(DISTINCT order_id) AS orders FROM raw_order_reviews GROUP BY review_id
),
widest AS (
    SELECT r.order_id, max(s.orders) AS max_orders_per_review_id
    FROM (SELECT DISTINCT order_id, review_id FROM raw_order_reviews) r
    JOIN sharing s USING (review_id)
    GROUP BY r.order_id
)
SELECT p.order_id, p.review_rows, p.distinct_reviews, p.distinct_scores,
       p.distinct_scores > 1 AS score_conflict, w.max_orders_per_review_id
FROM per_order p LEFT JOIN widest w USING (order_id)
