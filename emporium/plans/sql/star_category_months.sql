-- Units and revenue per purchase year, month and English category from the star schema.
SELECT d.year,
       d.month,
       p.category_english,
       CAST(SUM(f.units) AS BIGINT) AS units,
       SUM(f.price) AS revenue
FROM {fact_order_items} f
JOIN {dim_date} d ON d.date_key = f.purchase_date_key
JOIN {dim_product} p ON p.product_key = f.product_key
GROUP BY d.year, d.month, p.category_english
