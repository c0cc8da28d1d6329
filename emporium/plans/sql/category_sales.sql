-- Per display category: units, orders, money, a once-per-order rating and a dense revenue rank (SQL twin).
-- Each order is one row for a category first, so that its rating counts once.
SELECT category, SUM(units) AS units, COUNT(*) AS order_count,
       CAST(SUM(revenue) AS DECIMAL(28, 2)) AS item_revenue, CAST(SUM(freight) AS DECIMAL(28, 2)) AS freight,
       AVG(score) AS average_review_score, COUNT(score) AS reviewed_orders,
       DENSE_RANK() OVER (ORDER BY SUM(revenue) DESC NULLS LAST) AS revenue_rank
FROM (
    SELECT category, COUNT(*) AS units, SUM(price) AS revenue, SUM(freight_value) AS freight, MAX(review_score) AS score
    FROM {items}
    GROUP BY category, order_id
)
GROUP BY category
