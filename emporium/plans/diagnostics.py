"""Diagnostics of the marketplace tables: the investigations behind the cleaning rules.

Each function returns a small table that a data team reads before changing
a rule: where dates are missing by status, how large date inversions are,
which payment sequences have gaps, which reviews conflict, which spellings
collide, which rows drive each anomaly, and how well the features cover the
orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.functions.times import elapsed_days
from emporium.operators import profile
from emporium.operators.quality import spelling_counts

DATE_GAP_PAIRS = [("order_approved_at", "order_delivered_carrier_date"),
                  ("order_delivered_carrier_date", "order_delivered_customer_date")]

GAP_BUCKETS = [("(0,1]", 0, 1), ("(1,7]", 1, 7), ("(7,30]", 7, 30), ("(30,inf)", 30, None)]


def null_crosstab(raw_orders: DataFrame) -> DataFrame:
    """Order status against missing approval, carrier and delivery dates, with margins."""
    return profile.null_crosstab(raw_orders, "order_status",
                                 ["order_approved_at", "order_delivered_carrier_date",
                                  "order_delivered_customer_date"])


def date_gap_buckets(orders: DataFrame) -> DataFrame:
    """Size of each date inversion in day buckets, per inverted pair."""
    gaps = orders.select(F.explode(F.array(*[
        F.struct(F.lit(f"{a}, {b}").alias("pair"), elapsed_days(b, a).alias("gap"))
        for a, b in DATE_GAP_PAIRS])).alias("_g")).select("_g.*").where(F.col("gap") > 0)
    bucket = F.lit(None).cast("string")
    for label, lo, hi in reversed(GAP_BUCKETS):
        cond = F.col("gap") > lo
        if hi is not None:
            cond = cond & (F.col("gap") <= hi)
        bucket = F.when(cond, F.lit(label)).otherwise(bucket)
    return (gaps.withColumn("bucket", bucket).groupBy("pair", "bucket").agg(
        F.count(F.lit(1)).alias("orders"), F.min("gap").alias("min_gap"),
        F.max("gap").alias("max_gap"), F.avg("gap").alias("mean_gap"))
        .orderBy("pair", "min_gap"))


def sequence_gaps(raw_payments: DataFrame) -> DataFrame:
    """Orders whose payment sequence is not exactly 1..n, and whether cleaning flags them."""
    per_order = raw_payments.groupBy("order_id").agg(
        F.min("payment_sequential").cast("long").alias("min_sequence"),
        F.max("payment_sequential").cast("long").alias("max_sequence"),
        F.count(F.lit(1)).alias("payment_rows"))
    return (per_order.where((F.col("min_sequence") != 1)
                            | (F.col("max_sequence") != F.col("payment_rows")))
            .withColumn("flagged", F.col("min_sequence") > 1))


def duplicate_conflicts(raw_reviews: DataFrame) -> DataFrame:
    """Orders with several review rows: distinct reviews and scores, and review-id sharing."""
    per_order = raw_reviews.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("review_rows"),
        F.count_distinct("review_id").alias("distinct_reviews"),
        F.count_distinct("review_score").alias("distinct_scores"))
    repeated = per_order.where(F.col("review_rows") > 1)
    sharing = (raw_reviews.select("review_id", "order_id").distinct()
               .groupBy("review_id").agg(F.count(F.lit(1)).alias("_orders")))
    widest = (raw_reviews.select("order_id", "review_id").distinct()
              .join(sharing, "review_id")
              .groupBy("order_id").agg(F.max("_orders").alias("max_orders_per_review_id")))
    return (repeated.join(widest, "order_id", "left")
            .select("order_id", "review_rows", "distinct_reviews", "distinct_scores",
                    (F.col("distinct_scores") > 1).alias("score_conflict"),
                    "max_orders_per_review_id"))


def spelling_variants(raw_sellers: DataFrame) -> DataFrame:
    """Raw seller city spellings that collide after folding, with their rows."""
    return (spelling_counts(raw_sellers, "seller_city").where(F.col("spellings") > 1)
            .select("folded", "spelling", F.col("rows").alias("sellers"))
            .orderBy("folded", "spelling"))


def anomaly_drilldown(raw: dict[str, DataFrame], top: int = 10) -> DataFrame:
    """Offending rows, their sibling rows and top groups for each known anomaly.

    Long format: ``anomaly``, ``section`` (``offending``, ``sibling`` or
    ``top_group``), the table, a row key or group value, and a count. Ranked
    sections keep their top ``top`` entries.
    """
    pay, prod, items, geo, names = (raw["order_payments"], raw["products"], raw["order_items"],
                                    raw["geolocation"], raw["translation"])

    def rows_of(df, anomaly, table, predicate, key):
        return (df.where(predicate)
                .select(F.lit(anomaly).alias("anomaly"), F.lit("offending").alias("section"),
                        F.lit(table).alias("table"), key.cast("string").alias("item"),
                        F.lit(1).cast("long").alias("rows")))

    def siblings(df, offending, anomaly, table, key_cols, label):
        keys = offending.select(*key_cols).distinct()
        return (df.join(keys, key_cols, "left_semi")
                .select(F.lit(anomaly).alias("anomaly"), F.lit("sibling").alias("section"),
                        F.lit(table).alias("table"), label.cast("string").alias("item"),
                        F.lit(1).cast("long").alias("rows")))

    def top_groups(df, anomaly, table, column):
        return (df.groupBy(F.col(column).cast("string").alias("item")).agg(
            F.count(F.lit(1)).alias("rows")).orderBy(F.col("rows").desc(), "item").limit(top)
            .select(F.lit(anomaly).alias("anomaly"), F.lit("top_group").alias("section"),
                    F.lit(table).alias("table"), "item", "rows"))

    pay_key = F.concat_ws("#", "order_id", F.col("payment_sequential").cast("string"))
    zero_inst = pay.where(F.col("payment_installments") == 0)
    zero_value = pay.where(F.col("payment_value") == 0)
    undefined = pay.where(F.col("payment_type") == "not_defined")
    zero_weight = prod.where(F.col("product_weight_g") == 0)
    zero_freight = items.where(F.col("freight_value") == 0)
    untranslated = prod.join(names.select("product_category_name"), "product_category_name",
                             "left_anti").where(F.col("product_category_name").isNotNull())
    out_of_box = geo.where(~(F.col("geolocation_lat").between(-33.8, 5.3)
                             & F.col("geolocation_lng").between(-73.9, -34.8)))
    item_key = F.concat_ws("#", "order_id", F.col("order_item_id").cast("string"))
    parts = [
        rows_of(pay, "zero_installments", "order_payments", F.col("payment_installments") == 0, pay_key),
        siblings(pay, zero_inst, "zero_installments", "order_payments", ["order_id"], pay_key),
        top_groups(zero_inst, "zero_installments", "order_payments", "payment_type"),
        rows_of(pay, "zero_payment_value", "order_payments", F.col("payment_value") == 0, pay_key),
        siblings(pay, zero_value, "zero_payment_value", "order_payments", ["order_id"], pay_key),
        top_groups(zero_value, "zero_payment_value", "order_payments", "payment_type"),
        rows_of(pay, "undefined_payment_type", "order_payments",
                F.col("payment_type") == "not_defined", pay_key),
        siblings(pay, undefined, "undefined_payment_type", "order_payments", ["order_id"], pay_key),
        rows_of(prod, "zero_weight", "products", F.col("product_weight_g") == 0, F.col("product_id")),
        top_groups(zero_weight, "zero_weight", "products", "product_category_name"),
        rows_of(items, "zero_freight", "order_items", F.col("freight_value") == 0, item_key),
        siblings(items, zero_freight, "zero_freight", "order_items", ["order_id"], item_key),
        top_groups(zero_freight, "zero_freight", "order_items", "seller_id"),
        top_groups(untranslated, "untranslated_category", "products", "product_category_name"),
        rows_of(geo, "out_of_box_point", "geolocation",
                ~(F.col("geolocation_lat").between(-33.8, 5.3)
                  & F.col("geolocation_lng").between(-73.9, -34.8)),
                F.col("geolocation_zip_code_prefix")),
        top_groups(out_of_box, "out_of_box_point", "geolocation", "geolocation_state"),
        (items.where(F.col("price").isNotNull()).orderBy(F.col("price").desc(), "order_id",
                                                          "order_item_id").limit(top)
         .select(F.lit("highest_prices").alias("anomaly"), F.lit("top_group").alias("section"),
                 F.lit("order_items").alias("table"), item_key.alias("item"),
                 F.lit(1).cast("long").alias("rows"))),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def feature_coverage(order_features: DataFrame, customer_features: DataFrame,
                     product_features: DataFrame) -> DataFrame:
    """Coverage counts of the feature tables and negative intervals per duration."""
    orders = order_features.agg(
        F.count_if(~F.col("has_items")).alias("orders_without_items"),
        F.count_if(~F.col("has_payments")).alias("orders_without_payments"),
        F.count_if(~F.col("has_review")).alias("orders_without_review"),
        *[F.count_if(F.col(c) < 0).alias(f"negative_{c}") for c in
          ["approval_delay_days", "shipping_delay_days", "delivery_duration_days",
           "carrier_delivery_days"]])
    customers = customer_features.agg(
        F.count_if(F.col("order_count") == 0).alias("customers_without_orders"))
    products = product_features.agg(
        F.count_if(F.col("units_sold") == 0).alias("unsold_products"),
        F.count_if(F.col("flag_missing_category_translation")).alias("untranslated_products"))

    def long(df):
        return df.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("metric"), F.col(c).cast("long").alias("count"))
            for c in df.columns])).alias("_m")).select("_m.*")

    return long(orders).unionByName(long(customers)).unionByName(long(products))


def payment_mismatches(order_features: DataFrame) -> DataFrame:
    """Orders paying more or less than items plus freight by over a cent, or with negative intervals."""
    mismatch = F.coalesce(F.abs(F.col("payment_item_difference")) > 0.01, F.lit(False))
    negative = F.coalesce(F.col("shipping_delay_days") < 0, F.lit(False)) | \
        F.coalesce(F.col("carrier_delivery_days") < 0, F.lit(False))
    return (order_features.where(mismatch | negative)
            .select("order_id", "payment_item_difference", "shipping_delay_days",
                    "carrier_delivery_days", mismatch.alias("payment_mismatch"),
                    negative.alias("negative_interval")))


def value_distribution(order_features: DataFrame, customer_features: DataFrame) -> DataFrame:
    """Frequency tables of review score, items per order and orders per person."""
    return (profile.frequencies(order_features, "review_score", "review_score")
            .unionByName(profile.frequencies(order_features, "item_count", "items_per_order"))
            .unionByName(profile.frequencies(customer_features, "order_count", "orders_per_customer")))


def delivery_histogram(order_features: DataFrame, bins: int = 50) -> DataFrame:
    """Equal-width bins of delivery duration in days."""
    return profile.histogram(order_features, "delivery_duration_days", bins)


EARTH_RADIUS_KM = 6371.0


def haversine_km(lat1, lng1, lat2, lng2):
    """Great-circle distance in km on a sphere of radius 6371 km."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp, dl = p2 - p1, F.radians(lng2) - F.radians(lng1)
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    root = F.sqrt(a)
    # least() skips nulls, so the clamp must not turn an unknown point into 1.0.
    clamped = F.when(root > 1.0, F.lit(1.0)).otherwise(root)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(clamped)


def seller_customer_distance(items: DataFrame, sellers: DataFrame, order_features: DataFrame,
                             centroids: DataFrame) -> DataFrame:
    """Per item: distance between seller and customer ZIP centroids, freight and delivery time."""
    seller_geo = centroids.select(F.col("geolocation_zip_code_prefix").alias("seller_zip_code_prefix"),
                                  F.col("geolocation_lat").alias("_slat"),
                                  F.col("geolocation_lng").alias("_slng"))
    customer_geo = centroids.select(
        F.col("geolocation_zip_code_prefix").alias("customer_zip_code_prefix"),
        F.col("geolocation_lat").alias("_clat"), F.col("geolocation_lng").alias("_clng"))
    orders = order_features.select("order_id", "customer_zip_code_prefix", "delivery_duration_days")
    return (items.select("order_id", "order_item_id", "seller_id", "freight_value")
            .join(orders, "order_id", "left")
            .join(sellers.select("seller_id", "seller_zip_code_prefix"), "seller_id", "left")
            .join(seller_geo, "seller_zip_code_prefix", "left")
            .join(customer_geo, "customer_zip_code_prefix", "left")
            .select("order_id", "order_item_id",
                    haversine_km(F.col("_slat"), F.col("_slng"), F.col("_clat"), F.col("_clng"))
                    .alias("distance_km"),
                    "freight_value", "delivery_duration_days"))
