"""Star schema: five type-1 dimensions and two facts, rebuilt in full on every refresh.

Surrogate keys count from 1 in natural-key order and are local to one
refresh (``dense_keys``). Facts join dimensions on natural keys; Spark picks
broadcast or sort-merge joins from the runtime sizes, so a dimension is only
broadcast when adaptive execution has measured it below the threshold.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.functions.times import date_key
from emporium.operators.keys import dense_keys
from emporium.schemas import ORDER_TIMES


def dim_customer(customers: DataFrame) -> DataFrame:
    """One row per person with ``customer_key``."""
    persons = (customers.select("customer_unique_id")
               .where(F.col("customer_unique_id").isNotNull()).distinct())
    return dense_keys(persons, ["customer_unique_id"], "customer_key") \
        .select("customer_key", "customer_unique_id")


def dim_geography(geolocation: DataFrame, customers: DataFrame, sellers: DataFrame) -> DataFrame:
    """Every non-null ZIP prefix seen anywhere, with centroid attributes when covered."""
    zips = (geolocation.select(F.col("geolocation_zip_code_prefix").alias("zip_code_prefix"))
            .union(customers.select(F.col("customer_zip_code_prefix").alias("zip_code_prefix")))
            .union(sellers.select(F.col("seller_zip_code_prefix").alias("zip_code_prefix")))
            .where(F.col("zip_code_prefix").isNotNull())
            .distinct())
    keyed = dense_keys(zips, ["zip_code_prefix"], "geography_key")
    centroids = geolocation.select(
        F.col("geolocation_zip_code_prefix").alias("zip_code_prefix"),
        F.col("geolocation_city").alias("city"), F.col("geolocation_state").alias("state"),
        F.col("geolocation_lat").alias("latitude"), F.col("geolocation_lng").alias("longitude"),
        F.lit(True).alias("_covered"))
    return (keyed.join(centroids, "zip_code_prefix", "left")
            .select("geography_key", "zip_code_prefix", "city", "state", "latitude", "longitude",
                    F.coalesce("_covered", F.lit(False)).alias("has_coordinates")))


def dim_product(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Products with native and English category, physical attributes and the zero-weight flag."""
    keyed = dense_keys(products.select("product_id").distinct(), ["product_id"], "product_key")
    names = translation.select("product_category_name",
                               F.col("product_category_name_english").alias("category_english"))
    attrs = products.join(names, "product_category_name", "left")
    return keyed.join(attrs, "product_id").select(
        "product_key", "product_id", F.col("product_category_name").alias("category"),
        "category_english", F.col("product_weight_g").alias("weight_g"),
        F.col("product_length_cm").alias("length_cm"), F.col("product_height_cm").alias("height_cm"),
        F.col("product_width_cm").alias("width_cm"), F.col("product_photos_qty").alias("photos_qty"),
        "flag_zero_weight")


def dim_seller(sellers: DataFrame, geography: DataFrame) -> DataFrame:
    """Sellers with folded city, state and the geography key of their ZIP."""
    keyed = dense_keys(sellers.select("seller_id").distinct(), ["seller_id"], "seller_key")
    zips = geography.select(F.col("zip_code_prefix").alias("seller_zip_code_prefix"), "geography_key")
    return (keyed.join(sellers, "seller_id")
            .join(zips, "seller_zip_code_prefix", "left")
            .select("seller_key", "seller_id", F.col("seller_city").alias("city"),
                    F.col("seller_state").alias("state"), "geography_key"))


def dim_date(orders: DataFrame) -> DataFrame:
    """Every calendar day between the earliest and latest of the five order dates."""
    bounds = orders.agg(
        F.min(F.least(*[F.to_date(c) for c in ORDER_TIMES])).alias("_lo"),
        F.max(F.greatest(*[F.to_date(c) for c in ORDER_TIMES])).alias("_hi"))
    days = bounds.where(F.col("_lo").isNotNull()).select(
        F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 1 DAY"))).alias("full_date"))
    return days.select(
        date_key("full_date").alias("date_key"), "full_date",
        F.year("full_date").alias("year"), F.quarter("full_date").alias("quarter"),
        F.month("full_date").alias("month"), F.dayofmonth("full_date").alias("day"),
        F.weekofyear("full_date").alias("iso_week"),
        (F.weekday("full_date") + 1).alias("iso_weekday"))


FACT_ORDER_COLUMNS = [
    "order_id", "customer_key", "geography_key", "purchase_date_key", "approved_date_key",
    "carrier_date_key", "delivered_date_key", "estimated_date_key", "order_status", "item_count",
    "payment_count", "total_item_value", "total_freight", "total_payment", "review_score",
    "delivery_duration_days", "delivery_delay_days", "is_late", "flag_carrier_before_approval",
    "flag_delivery_before_carrier", "flag_delivered_missing_date",
]


def fact_orders(order_metrics: DataFrame, orders: DataFrame, customers: DataFrame,
                customer_dim: DataFrame, geography: DataFrame) -> DataFrame:
    """Order-grain fact with customer, geography and five role-playing date keys."""
    flags = orders.select("order_id", "order_approved_at", "order_delivered_carrier_date",
                          "flag_carrier_before_approval", "flag_delivery_before_carrier",
                          "flag_delivered_missing_date")
    zips = customers.select("customer_id", "customer_zip_code_prefix")
    geo = geography.select(F.col("zip_code_prefix").alias("customer_zip_code_prefix"), "geography_key")
    return (order_metrics.join(flags, "order_id", "left")
            .join(zips, "customer_id", "left")
            .join(customer_dim, "customer_unique_id", "left")
            .join(geo, "customer_zip_code_prefix", "left")
            .withColumns({
                "purchase_date_key": date_key("order_purchase_timestamp"),
                "approved_date_key": date_key("order_approved_at"),
                "carrier_date_key": date_key("order_delivered_carrier_date"),
                "delivered_date_key": date_key("order_delivered_customer_date"),
                "estimated_date_key": date_key("order_estimated_delivery_date"),
            })
            .select(*FACT_ORDER_COLUMNS))


def fact_order_items(items: DataFrame, orders_fact: DataFrame, product_dim: DataFrame,
                     seller_dim: DataFrame) -> DataFrame:
    """Item-grain fact: one unit per row with its keys, price and freight; no payments."""
    return (items.select("order_id", "order_item_id", "product_id", "seller_id", "price",
                         "freight_value")
            .join(orders_fact.select("order_id", "customer_key", "purchase_date_key"), "order_id")
            .join(product_dim.select("product_id", "product_key"), "product_id")
            .join(seller_dim.select("seller_id", "seller_key"), "seller_id")
            .select("order_id", "order_item_id", "customer_key", "product_key", "seller_key",
                    "purchase_date_key", F.lit(1).alias("units"), "price", "freight_value"))


def build_star(cleaned: Mapping[str, DataFrame], order_metrics: DataFrame) -> dict[str, DataFrame]:
    """All seven star tables from the cleaned tables and the order metrics."""
    customers = dim_customer(cleaned["customers"])
    geography = dim_geography(cleaned["geolocation"], cleaned["customers"], cleaned["sellers"])
    products = dim_product(cleaned["products"], cleaned["translation"])
    sellers = dim_seller(cleaned["sellers"], geography)
    dates = dim_date(cleaned["orders"])
    orders = fact_orders(order_metrics, cleaned["orders"], cleaned["customers"], customers, geography)
    items = fact_order_items(cleaned["order_items"], orders, products, sellers)
    return {"dim_customer": customers, "dim_geography": geography, "dim_product": products,
            "dim_seller": sellers, "dim_date": dates, "fact_orders": orders,
            "fact_order_items": items}


def warehouse_checks(star: Mapping[str, DataFrame], cleaned: Mapping[str, DataFrame]) -> DataFrame:
    """Nine exact checks of a star schema against its sources; null equals null."""
    spark = next(iter(star.values())).sparkSession

    def count(df):
        return df.agg(F.count(F.lit(1)).cast("decimal(38,2)")).scalar()

    def total(df, column):
        return df.agg(F.sum(column).cast("decimal(38,2)")).scalar()

    persons = cleaned["customers"].select("customer_unique_id").where(
        F.col("customer_unique_id").isNotNull()).distinct()
    checks = [
        ("orders", count(star["fact_orders"]), count(cleaned["orders"])),
        ("items", count(star["fact_order_items"]), count(cleaned["order_items"])),
        ("customers", count(star["dim_customer"]), count(persons)),
        ("products", count(star["dim_product"]), count(cleaned["products"])),
        ("sellers", count(star["dim_seller"]), count(cleaned["sellers"])),
        ("item_value", total(star["fact_order_items"], "price"), total(cleaned["order_items"], "price")),
        ("freight", total(star["fact_order_items"], "freight_value"),
         total(cleaned["order_items"], "freight_value")),
        ("payments", total(star["fact_orders"], "total_payment"),
         total(cleaned["order_payments"], "payment_value")),
        ("order_item_value", total(star["fact_orders"], "total_item_value"),
         total(cleaned["order_items"], "price")),
    ]
    one = spark.range(1)
    rows = [one.select(F.lit(name).alias("check"), actual.alias("actual"),
                       expected.alias("expected"), actual.eqNullSafe(expected).alias("passed"))
            for name, actual, expected in checks]
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out
