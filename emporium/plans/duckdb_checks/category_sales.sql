-- Per display category over all orders: units, orders, money, a once-per-order rating and a dense revenue rank.
WITH reviews AS (
    SELECT order_id, review_score
    FROM (SELECT *, row_number() OVER (
              PARTITION BY order_id
              ORDER BY CAST(review_answer_timestamp AS TIMESTAMP) DESC NULLS FIRST, review_id DESC) AS rn
          FROM raw_order_reviews)
    WHERE rn = 1
),
names AS (
    SELECT product_category_name, product_category_name_english FROM raw_category_translation
    UNION ALL
    SELECT * FROM (VALUES ('pc_gamer', 'pc_gamer'),
                          ('portateis_cozinha_e_preparadores_de_alimentos', 'portable_kitchen_and_food_preparers'),
                          ('unknown', 'unknown')) v(product_category_name, product_category_name_english)
    WHERE v.product_category_name NOT IN (SELECT product_category_name FROM raw_category_translation)
),
enriched AS (
    SELECT i.order_id, CAST(i.price AS DECIMAL(18, 2)) AS price,
           CAST(i.freight_value AS DECIMAL(18, 2)) AS freight, r.review_score,
           coalesce(n.product_category_name_english, coalesce(p.product_category_name, 'unknown'), 'unknown')
               AS category
    FROM raw_order_items i
    JOIN raw_orders o USING (order_id)
    LEFT JOIN reviews r USING (order_id)
    LEFT JOIN raw_products p USING (product_id)
    LEFT JOIN names n ON n.product_category_name = coalesce(p.product_category_name, 'unknown')
)
-- Each order is one row for a category first, so that its rating counts once.
SELECT category, CAST(sum(units) AS BIGINT) AS units, count(*) AS order_count, sum(revenue) AS item_revenue,
       sum(freight) AS freight, avg(score) AS average_review_score, count(score) AS reviewed_orders,
       CAST(dense_rank() OVER (ORDER BY sum(revenue) DESC NULLS LAST) AS INTEGER) AS revenue_rank
FROM (SELECT category, count(*) AS units, sum(price) AS revenue, sum(freight) AS freight, max(review_score) AS score
      FROM enriched GROUP BY category, order_id)
GROUP BY category
