"""Table names, grains and fixed row shapes shared by every layer."""

from __future__ import annotations

from pyspark.sql.types import (BooleanType, DecimalType, DoubleType, LongType, StringType,
                               StructField, StructType)

MONEY = DecimalType(18, 2)
AMOUNT = DecimalType(38, 2)

# Short label of each table, mapped to the name of its raw source table.
RAW_TABLES = {
    "customers": "raw_customers",
    "orders": "raw_orders",
    "order_items": "raw_order_items",
    "order_payments": "raw_order_payments",
    "order_reviews": "raw_order_reviews",
    "products": "raw_products",
    "sellers": "raw_sellers",
    "geolocation": "raw_geolocation",
    "translation": "raw_category_translation",
}

EVENT_MESSAGES = "order_event_messages"

# Columns each raw table must carry; extra columns pass through.
RAW_REQUIRED = {
    "customers": ["customer_id", "customer_unique_id", "customer_zip_code_prefix",
                  "customer_city", "customer_state"],
    "orders": ["order_id", "customer_id", "order_status", "order_purchase_timestamp",
               "order_approved_at", "order_delivered_carrier_date",
               "order_delivered_customer_date", "order_estimated_delivery_date"],
    "order_items": ["order_id", "order_item_id", "product_id", "seller_id",
                    "shipping_limit_date", "price", "freight_value"],
    "order_payments": ["order_id", "payment_sequential", "payment_type",
                       "payment_installments", "payment_value"],
    "order_reviews": ["review_id", "order_id", "review_score", "review_comment_title",
                      "review_comment_message", "review_creation_date",
                      "review_answer_timestamp"],
    "products": ["product_id", "product_category_name", "product_weight_g",
                 "product_length_cm", "product_height_cm", "product_width_cm",
                 "product_photos_qty"],
    "sellers": ["seller_id", "seller_zip_code_prefix", "seller_city", "seller_state"],
    "geolocation": ["geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng",
                    "geolocation_city", "geolocation_state"],
    "translation": ["product_category_name", "product_category_name_english"],
}

ORDER_TIMES = ["order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date",
               "order_delivered_customer_date", "order_estimated_delivery_date"]

ORDER_STATUSES = ["delivered", "shipped", "canceled", "unavailable", "invoiced", "processing",
                  "created", "approved"]

PAYMENT_TYPES = ["credit_card", "boleto", "voucher", "debit_card"]

FINDING_SCHEMA = StructType([
    StructField("table", StringType()),
    StructField("check", StringType()),
    StructField("column", StringType()),
    StructField("count", LongType()),
    StructField("percent", DoubleType()),
    StructField("severity", StringType()),
    StructField("message", StringType()),
])

RECONCILIATION_SCHEMA = StructType([
    StructField("check", StringType()),
    StructField("actual", AMOUNT),
    StructField("expected", AMOUNT),
    StructField("passed", BooleanType()),
])
