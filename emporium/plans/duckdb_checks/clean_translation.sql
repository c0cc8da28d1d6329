-- Category translations plus the three fixed rows whose key is absent.
WITH fixed(product_category_name, product_category_name_english) AS (
    VALUES ('pc_gamer', 'pc_gamer'),
           ('portateis_cozinha_e_preparadores_de_alimentos', 'portable_kitchen_and_food_preparers'),
           ('unknown', 'unknown'))
SELECT product_category_name, product_category_name_english FROM raw_category_translation
UNION ALL
SELECT f.product_category_name, f.product_category_name_english
FROM fixed f
WHERE f.product_category_name NOT IN (SELECT product_category_name FROM raw_category_translation)
