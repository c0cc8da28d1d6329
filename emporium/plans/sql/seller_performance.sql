-- Per seller: item money and once-per-order delivery, lateness and rating with location (SQL twin).
-- Each order is one row for a seller first, so that its delivery and rating count once.
SELECT sold.*, place.seller_city, place.seller_state
FROM (
    SELECT seller_id, SUM(units) AS units, CAST(SUM(revenue) AS DECIMAL(28, 2)) AS item_revenue,
           CAST(SUM(freight) AS DECIMAL(28, 2)) AS freight, COUNT(*) AS order_count,
           AVG(days) AS average_delivery_days, AVG(CAST(late AS INT)) AS late_delivery_rate,
           COUNT(late) AS known_delivery_outcomes, AVG(score) AS average_review_score
    FROM (
        SELECT seller_id, order_id, COUNT(*) AS units, SUM(price) AS revenue, SUM(freight_value) AS freight,
               MAX(delivery_duration_days) AS days, MAX(is_late) AS late, MAX(review_score) AS score
        FROM {items}
        GROUP BY seller_id, order_id
    )
    GROUP BY seller_id
) AS sold
LEFT JOIN {sellers} AS place ON place.seller_id = sold.seller_id
