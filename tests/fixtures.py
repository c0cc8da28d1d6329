"""Small hand-written marketplace tables with known answers.

Three orders drive most tests: o1 (two items, three payments, carrier before
approval), o2 (late, two products and two sellers) and o3 (canceled, no
children). All values are made up for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emporium.plans import cleaning


def raw_tables(spark: SparkSession) -> dict[str, DataFrame]:
    customers = spark.createDataFrame([
        ("c1", "u1", 123, "sao paulo", "SP"),
        ("c2", "u1", 123, "sao paulo", "SP"),
        ("c3", "u2", 4567, "other", "RJ"),
        ("c4", "u3", 99999, "other", "RJ"),
    ], "customer_id string, customer_unique_id string, customer_zip_code_prefix bigint, "
       "customer_city string, customer_state string")
    orders = spark.createDataFrame([
        ("o1", "c1", "delivered", "2020-01-01 00:00:00", "2020-01-02 00:00:00", "2020-01-01 00:00:00",
         "2020-01-10 18:00:00", "2020-01-10 00:00:00"),
        ("o2", "c2", "delivered", "2020-02-01 00:00:00", "2020-02-01 00:00:00", "2020-02-03 00:00:00",
         "2020-02-12 00:00:00", "2020-02-10 00:00:00"),
        ("o3", "c3", "canceled", "2020-03-01 00:00:00", None, None, None, "2020-03-20 00:00:00"),
    ], "order_id string, customer_id string, order_status string, order_purchase_timestamp string, "
       "order_approved_at string, order_delivered_carrier_date string, "
       "order_delivered_customer_date string, order_estimated_delivery_date string")
    items = spark.createDataFrame([
        ("o1", 1, "p1", "s1", "2020-01-05 00:00:00", 10.0, 1.0),
        ("o1", 2, "p1", "s1", "2020-01-05 00:00:00", 20.0, 1.0),
        ("o2", 1, "p1", "s1", "2020-01-05 00:00:00", 30.0, 2.0),
        ("o2", 2, "p2", "s2", "2020-01-05 00:00:00", 40.0, 2.0),
    ], "order_id string, order_item_id bigint, product_id string, seller_id string, "
       "shipping_limit_date string, price double, freight_value double")
    payments = spark.createDataFrame([
        ("o1", 1, "credit_card", 1, 5.0),
        ("o1", 2, "credit_card", 0, 15.0),
        ("o1", 3, "credit_card", 1, 12.0),
        ("o2", 1, "credit_card", 1, 74.0),
    ], "order_id string, payment_sequential bigint, payment_type string, "
       "payment_installments bigint, payment_value double")
    reviews = spark.createDataFrame([
        ("r1", "o1", 5, "good", None, "2020-02-15 00:00:00", "2020-02-16 00:00:00"),
        ("r1", "o2", 1, None, None, "2020-02-15 00:00:00", "2020-02-16 00:00:00"),
    ], "review_id string, order_id string, review_score bigint, review_comment_title string, "
       "review_comment_message string, review_creation_date string, review_answer_timestamp string")
    products = spark.createDataFrame([
        ("p1", "a", 1.0, 1.0, 1.0, 100.0, 1.0, 1.0, 1.0),
        ("p2", "untranslated", 1.0, 1.0, 1.0, 0.0, 1.0, 1.0, 1.0),
        ("p3", "a", 1.0, 1.0, 1.0, 200.0, 1.0, 1.0, 1.0),
    ], "product_id string, product_category_name string, product_name_lenght double, "
       "product_description_lenght double, product_photos_qty double, product_weight_g double, "
       "product_length_cm double, product_height_cm double, product_width_cm double")
    sellers = spark.createDataFrame([("s1", 123, "sao paulo", "SP"), ("s2", 88888, "other", "RJ")],
                                    "seller_id string, seller_zip_code_prefix bigint, "
                                    "seller_city string, seller_state string")
    geolocation = spark.createDataFrame([(123, -23.5, -46.6, "sao paulo", "SP")],
                                        "geolocation_zip_code_prefix bigint, geolocation_lat double, "
                                        "geolocation_lng double, geolocation_city string, "
                                        "geolocation_state string")
    translation = spark.createDataFrame([("a", "category a")],
                                        "product_category_name string, "
                                        "product_category_name_english string")
    return {"customers": customers, "orders": orders, "order_items": items,
            "order_payments": payments, "order_reviews": reviews, "products": products,
            "sellers": sellers, "geolocation": geolocation, "translation": translation}


def cleaned_tables(spark: SparkSession) -> dict[str, DataFrame]:
    return cleaning.clean_tables(raw_tables(spark))
