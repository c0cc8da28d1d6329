"""Order, customer and product feature tables.

Every table has a declared grain, and child rows are aggregated to the
parent's grain before any join, so money never multiplies. Unknown is not
zero: absent children give zero counts but null amounts.

All order-level child aggregates group by ``order_id``; their outputs are
hash-partitioned on that key, so the joins that assemble the order grain
reuse that partitioning instead of shuffling again.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from emporium.functions.money import mean_of
from emporium.functions.times import elapsed_days
from emporium.schemas import ORDER_TIMES


class PreconditionError(ValueError):
    """Raised when the inputs of a feature build break a precondition."""


# ---------------------------------------------------------------------------
# Preconditions
# ---------------------------------------------------------------------------

_CONTRACT_KEYS = [
    ("customers", ["customer_id"]),
    ("orders", ["order_id"]),
    ("products", ["product_id"]),
    ("translation", ["product_category_name"]),
    ("order_items", ["order_id", "order_item_id"]),
    ("order_payments", ["order_id", "payment_sequential"]),
    ("order_reviews", ["order_id"]),
]

_CONTRACT_REFERENCES = [
    ("orders", "customer_id", "customers", "customer_id"),
    ("order_items", "order_id", "orders", "order_id"),
    ("order_items", "product_id", "products", "product_id"),
    ("order_payments", "order_id", "orders", "order_id"),
    ("order_reviews", "order_id", "orders", "order_id"),
]

_CONTRACT_COLUMNS = {
    "customers": ["customer_id", "customer_unique_id", "customer_zip_code_prefix",
                  "customer_city", "customer_state"],
    "orders": ["order_id", "customer_id", "order_status", *ORDER_TIMES],
    "order_items": ["order_id", "order_item_id", "product_id", "seller_id", "price",
                    "freight_value"],
    "order_payments": ["order_id", "payment_sequential", "payment_value"],
    "order_reviews": ["order_id", "review_id", "review_score", "has_comment",
                      "review_answer_timestamp"],
    "products": ["product_id", "product_category_name"],
    "translation": ["product_category_name", "product_category_name_english"],
}

_CONTRACT_TIMES = {"orders": ORDER_TIMES,
                   "order_reviews": ["review_creation_date", "review_answer_timestamp"]}


def precondition_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row (table, check, column, count) per violated precondition.

    Checks: ``missing_column``, ``duplicate_key`` and ``null_key`` per grain,
    ``bad_reference`` for child rows whose key is null or has no parent (and
    null persons), and ``not_datetime`` for unparsed times. Key and reference
    checks are grouped counts and anti joins; they stay lazy until a gate
    collects the few result rows.
    """
    spark = next(iter(tables.values())).sparkSession
    static = []
    for label, columns in _CONTRACT_COLUMNS.items():
        if label not in tables:
            continue
        for c in columns:
            if c not in tables[label].columns:
                static.append((label, "missing_column", c, 0))
    for label, columns in _CONTRACT_TIMES.items():
        if label in tables:
            for c in columns:
                if c in tables[label].columns and not isinstance(
                        tables[label].schema[c].dataType, TimestampNTZType):
                    static.append((label, "not_datetime", c, 0))
    frames = [spark.createDataFrame(static, "table string, check string, column string, count bigint")]

    def present(label, cols):
        return label in tables and all(c in tables[label].columns for c in cols)

    for label, key in _CONTRACT_KEYS:
        if not present(label, key):
            continue
        df = tables[label]
        any_null = F.lit(False)
        for c in key:
            any_null = any_null | F.col(c).isNull()
        per_key = (df.groupBy(*key).agg(F.count(F.lit(1)).alias("_n"))
                   .withColumn("_null", any_null))
        label_col = ",".join(key)
        frames.append(per_key.agg(
            F.coalesce(F.sum(F.when(~F.col("_null"), F.col("_n") - 1)), F.lit(0)).alias("dup"),
            F.coalesce(F.sum(F.when(F.col("_null"), F.col("_n"))), F.lit(0)).alias("nul"))
            .select(F.lit(label).alias("table"),
                    F.explode(F.array(
                        F.struct(F.lit("duplicate_key").alias("check"), F.col("dup").alias("count")),
                        F.struct(F.lit("null_key").alias("check"), F.col("nul").alias("count")))
                    ).alias("_f"))
            .select("table", "_f.check", F.lit(label_col).alias("column"), "_f.count"))
    for child, column, parent, parent_column in _CONTRACT_REFERENCES:
        if not (present(child, [column]) and present(parent, [parent_column])):
            continue
        keys = tables[parent].select(F.col(parent_column).alias(column)).where(F.col(column).isNotNull())
        orphans = tables[child].select(column).join(keys.distinct(), column, "left_anti")
        frames.append(orphans.agg(F.count(F.lit(1)).alias("count"))
                      .select(F.lit(child).alias("table"), F.lit("bad_reference").alias("check"),
                              F.lit(column).alias("column"), "count"))
    if present("customers", ["customer_unique_id"]):
        frames.append(tables["customers"].where(F.col("customer_unique_id").isNull())
                      .agg(F.count(F.lit(1)).alias("count"))
                      .select(F.lit("customers").alias("table"), F.lit("bad_reference").alias("check"),
                              F.lit("customer_unique_id").alias("column"), "count"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.where((F.col("count") > 0) | F.col("check").isin("missing_column", "not_datetime"))


def require_preconditions(tables: Mapping[str, DataFrame]) -> None:
    """Fail fast when any precondition of the feature build is violated."""
    rows = precondition_violations(tables).limit(50).collect()
    if rows:
        detail = "; ".join(f"{r['table']}.{r['column']} {r['check']} ({r['count']})" for r in rows)
        raise PreconditionError(f"feature inputs break their contracts: {detail}")


# ---------------------------------------------------------------------------
# Child aggregates at the order grain
# ---------------------------------------------------------------------------

def item_totals(items: DataFrame, products: DataFrame | None = None) -> DataFrame:
    """Per order: item money, counts and distinct products, sellers and categories."""
    if products is not None:
        items = items.join(products.select("product_id", "product_category_name"),
                           "product_id", "left")
    aggs = [
        F.sum("price").alias("total_item_value"),
        F.sum("freight_value").alias("total_freight"),
        mean_of(F.sum("price"), F.count("price")).alias("average_item_price"),
        F.count(F.lit(1)).alias("item_count"),
        F.count_distinct("product_id").alias("product_count"),
        F.count_distinct("seller_id").alias("seller_count"),
        F.count_if(F.col("price").isNull()).alias("missing_item_price_count"),
        F.count_if(F.col("freight_value").isNull()).alias("missing_freight_count"),
    ]
    if products is not None:
        aggs.append(F.count_distinct("product_category_name").alias("category_count"))
    return items.groupBy("order_id").agg(*aggs).withColumn("_has_items", F.lit(True))


def payment_totals(payments: DataFrame) -> DataFrame:
    """Per order: known payment total, payment rows, missing values and any-flag per ``flag_*``."""
    flags = [c for c in payments.columns if c.startswith("flag_")]
    return (payments.groupBy("order_id").agg(
        F.sum("payment_value").alias("total_payment"),
        F.count(F.lit(1)).alias("payment_count"),
        F.count_if(F.col("payment_value").isNull()).alias("missing_payment_value_count"),
        *[F.bool_or(F.col(c)).alias(c) for c in flags])
        .withColumn("_has_payments", F.lit(True)))


def _review_part(reviews: DataFrame) -> DataFrame:
    return reviews.select("order_id", "review_score", "has_comment",
                          F.lit(True).alias("_has_review"))


def _order_grain(tables: Mapping[str, DataFrame], with_products: bool) -> DataFrame:
    """Orders left-joined to their child aggregates and customer columns.

    ``_customer_found`` marks orders whose customer record exists.
    """
    orders = tables["orders"]
    items = item_totals(tables["order_items"], tables["products"] if with_products else None)
    payments = payment_totals(tables["order_payments"])
    reviews = _review_part(tables["order_reviews"])
    customers = (tables["customers"].select("customer_id", "customer_unique_id",
                                            "customer_zip_code_prefix", "customer_city",
                                            "customer_state")
                 .withColumn("_customer_found", F.lit(True)))
    joined = (orders.join(items, "order_id", "left")
              .join(payments, "order_id", "left")
              .join(reviews, "order_id", "left")
              .join(customers, "customer_id", "left"))
    count_cols = ["item_count", "product_count", "seller_count", "missing_item_price_count",
                  "missing_freight_count", "payment_count", "missing_payment_value_count"]
    if with_products:
        count_cols.append("category_count")
    purchase, approved = F.col("order_purchase_timestamp"), F.col("order_approved_at")
    carrier, delivered = F.col("order_delivered_carrier_date"), F.col("order_delivered_customer_date")
    delay = F.datediff(F.to_date(delivered), F.to_date(F.col("order_estimated_delivery_date")))
    return joined.withColumns({
        **{c: F.coalesce(F.col(c), F.lit(0).cast("long")) for c in count_cols},
        "has_items": F.coalesce(F.col("_has_items"), F.lit(False)),
        "has_payments": F.coalesce(F.col("_has_payments"), F.lit(False)),
        "has_review": F.coalesce(F.col("_has_review"), F.lit(False)),
        "_customer_found": F.coalesce(F.col("_customer_found"), F.lit(False)),
        "approval_delay_days": elapsed_days(purchase, approved),
        "shipping_delay_days": elapsed_days(approved, carrier),
        "delivery_duration_days": elapsed_days(purchase, delivered),
        "carrier_delivery_days": elapsed_days(carrier, delivered),
        "delivery_delay_days": delay,
        "is_late": delay > 0,
        "purchase_year": F.year(purchase),
        "purchase_month": F.date_format(purchase, "yyyy-MM"),
        "purchase_day_of_week": F.weekday(purchase),
        "purchase_hour": F.hour(purchase),
        "payment_item_difference": (F.col("total_payment") - F.col("total_item_value")
                                    - F.col("total_freight")).cast("decimal(29,2)"),
    })


ORDER_FEATURE_ADDED = [
    "customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state",
    "total_item_value", "total_freight", "average_item_price", "item_count", "product_count",
    "seller_count", "category_count", "missing_item_price_count", "missing_freight_count",
    "total_payment", "payment_count", "missing_payment_value_count",
]

ORDER_FEATURE_TAIL = [
    "review_score", "has_comment", "has_items", "has_payments", "has_review",
    "approval_delay_days", "shipping_delay_days", "delivery_duration_days",
    "carrier_delivery_days", "delivery_delay_days", "is_late", "purchase_year",
    "purchase_month", "purchase_day_of_week", "purchase_hour", "payment_item_difference",
]


def build_order_features(tables: Mapping[str, DataFrame], check: bool = True,
                         with_categories: bool = True) -> DataFrame:
    """One row per order of any status with customer columns, child totals and derived measures.

    ``tables`` holds the cleaned ``orders``, ``customers``, ``order_items``,
    ``order_payments``, ``order_reviews`` and ``products``. Consumers that do
    not need ``category_count`` pass ``with_categories=False``, which skips the
    items-to-products join (a shuffle on a key that a best-selling product
    skews); the column is then null.
    """
    if check:
        require_preconditions({k: tables[k] for k in
                               ["orders", "customers", "order_items", "order_payments",
                                "order_reviews", "products"] if k in tables})
    grain = _order_grain(tables, with_products=with_categories)
    if not with_categories:
        grain = grain.withColumn("category_count", F.lit(None).cast("long"))
    flags = [c for c in tables["order_payments"].columns if c.startswith("flag_")]
    order_cols = [c for c in tables["orders"].columns]
    return grain.select(*order_cols, *ORDER_FEATURE_ADDED, *flags, *ORDER_FEATURE_TAIL)


ORDER_METRIC_COLUMNS = [
    "order_id", "customer_id", "customer_unique_id", "customer_state", "order_status",
    "order_purchase_timestamp", "order_delivered_customer_date", "order_estimated_delivery_date",
    "total_item_value", "total_freight", "total_payment", "item_count", "payment_count",
    "review_score", "delivery_duration_days", "delivery_delay_days", "is_late",
]


def build_order_metrics(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Slim order grain for SQL reports and the warehouse; orders need a customer record."""
    grain = _order_grain(tables, with_products=False)
    return grain.where(F.col("_customer_found")).select(*ORDER_METRIC_COLUMNS)


def build_customer_features(customers: DataFrame, order_features: DataFrame) -> DataFrame:
    """One row per person, including people without orders."""
    per_person = order_features.groupBy("customer_unique_id").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("total_payment").alias("_spend"),
        mean_of(F.sum("total_payment"), F.count("total_payment")).alias("average_order_value"),
        F.sum("item_count").alias("total_items_purchased"),
        F.min("order_purchase_timestamp").alias("first_purchase"),
        F.max("order_purchase_timestamp").alias("last_purchase"),
        # Whole microseconds, so that the mean does not depend on the order of the rows.
        (mean_of(F.sum(F.round(F.col("delivery_duration_days") * 86_400_000_000).cast("long")),
                 F.count("delivery_duration_days")) / 86_400_000_000)
        .alias("average_delivery_duration_days"),
        mean_of(F.sum("review_score"), F.count("review_score")).alias("average_review_score"),
        F.count("review_score").alias("reviewed_order_count"),
        F.count_if(F.col("has_payments")).alias("orders_with_payment"),
        F.count("total_payment").alias("orders_with_known_payment"),
    )
    persons = customers.select("customer_unique_id").where(
        F.col("customer_unique_id").isNotNull()).distinct()
    joined = persons.join(per_person, "customer_unique_id", "left")
    zero = F.lit(0).cast("long")
    return joined.select(
        "customer_unique_id",
        F.coalesce("order_count", zero).alias("order_count"),
        F.when(F.col("order_count").isNull(), F.lit(0).cast("decimal(38,2)"))
        .otherwise(F.col("_spend").cast("decimal(38,2)")).alias("total_spend"),
        "average_order_value",
        F.coalesce("total_items_purchased", zero).alias("total_items_purchased"),
        "first_purchase", "last_purchase", "average_delivery_duration_days",
        "average_review_score",
        F.coalesce("reviewed_order_count", zero).alias("reviewed_order_count"),
        F.coalesce("orders_with_payment", zero).alias("orders_with_payment"),
        F.coalesce("orders_with_known_payment", zero).alias("orders_with_known_payment"),
        elapsed_days("first_purchase", "last_purchase").alias("active_period_days"),
        (F.coalesce("order_count", zero) > 1).alias("is_repeat_customer"),
    )


def build_product_features(products: DataFrame, items: DataFrame, translation: DataFrame,
                           order_features: DataFrame) -> DataFrame:
    """One row per catalog product, sold or not, with a rating counted once per order.

    The rating is a two-level aggregate: distinct (product, order) pairs with a
    known score first, then per product. Sums and counts are carried upward,
    never means.
    """
    orders = order_features.select("order_id", "customer_unique_id", "review_score")
    sold = items.join(orders, "order_id", "left")
    sales = sold.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("units_sold"),
        F.count_distinct("order_id").alias("order_count"),
        F.count_distinct("customer_unique_id").alias("customer_count"),
        F.count_distinct("seller_id").alias("seller_count"),
        F.sum("price").alias("_revenue"),
        F.sum("freight_value").alias("_freight"),
        mean_of(F.sum("price"), F.count("price")).alias("average_selling_price"),
        mean_of(F.sum("freight_value"), F.count("freight_value")).alias("average_freight"),
        F.count_if(F.col("price").isNull()).alias("missing_price_count"),
        F.count_if(F.col("freight_value").isNull()).alias("missing_freight_count"),
    )
    rated = (sold.where(F.col("review_score").isNotNull())
             .select("product_id", "order_id", "review_score").distinct()
             .groupBy("product_id").agg(
                 mean_of(F.sum("review_score"), F.count(F.lit(1))).alias("average_review_score"),
                 F.count(F.lit(1)).alias("review_count")))
    names = (translation.select("product_category_name", "product_category_name_english")
             .withColumn("_translated", F.lit(True)))
    zero = F.lit(0).cast("long")
    unsold = F.col("units_sold").isNull()
    base = (products.join(names, "product_category_name", "left")
            .join(sales, "product_id", "left")
            .join(rated, "product_id", "left"))
    return base.select(
        *products.columns,
        "product_category_name_english",
        F.col("_translated").isNull().alias("flag_missing_category_translation"),
        F.coalesce("units_sold", zero).alias("units_sold"),
        F.coalesce("order_count", zero).alias("order_count"),
        F.coalesce("customer_count", zero).alias("customer_count"),
        F.coalesce("seller_count", zero).alias("seller_count"),
        F.when(unsold, F.lit(0).cast("decimal(28,2)")).otherwise(F.col("_revenue")).alias("revenue"),
        F.when(unsold, F.lit(0).cast("decimal(28,2)")).otherwise(F.col("_freight")).alias("total_freight"),
        "average_selling_price", "average_freight",
        F.coalesce("missing_price_count", zero).alias("missing_price_count"),
        F.coalesce("missing_freight_count", zero).alias("missing_freight_count"),
        "average_review_score",
        F.coalesce("review_count", zero).alias("review_count"),
    )


def build_customer_order_sequence(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Each order's position in its buyer's history and the buyer's running payment.

    Orders are ranked by purchase time, then order id, within each person. The
    running values are an exact two-level prefix sum, so a person with a very
    large share of all orders is never sorted in one task: ranks and running
    sums are computed within (person, purchase month), and each block then
    adds the counts and known payments of the person's earlier months, taken
    from a small per-person-month table.
    """
    items = tables["order_items"].groupBy("order_id").agg(F.sum("price").alias("total_item_value"))
    payments = tables["order_payments"].groupBy("order_id").agg(
        F.sum("payment_value").alias("total_payment"))
    people = tables["customers"].select("customer_id", "customer_unique_id")
    orders = (tables["orders"].select("order_id", "customer_id", "order_status",
                                      "order_purchase_timestamp")
              .join(items, "order_id", "left").join(payments, "order_id", "left")
              .join(people, "customer_id", "left")
              .withColumn("_block", F.trunc(F.to_date("order_purchase_timestamp"), "month")))
    person = "customer_unique_id"
    within = Window.partitionBy(person, "_block").orderBy("order_purchase_timestamp", "order_id")
    local = orders.withColumns({
        "_rank": F.row_number().over(within),
        "_paid": F.sum("total_payment").over(within.rowsBetween(Window.unboundedPreceding,
                                                                 Window.currentRow)),
    })
    earlier = Window.partitionBy(person).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (orders.groupBy(person, "_block").agg(F.count(F.lit(1)).alias("_n"),
                                                   F.sum("total_payment").alias("_pay"))
              .select(person, "_block",
                      F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_n_before"),
                      F.sum("_pay").over(earlier).alias("_pay_before")))
    joined = local.join(blocks, [person, "_block"], "left")
    running = F.when(F.col("_paid").isNull() & F.col("_pay_before").isNull(), F.lit(None)).otherwise(
        F.coalesce(F.col("_pay_before"), F.lit(0)) + F.coalesce(F.col("_paid"), F.lit(0)))
    return joined.select(
        "order_id", person, "order_purchase_timestamp", "total_item_value", "total_payment",
        (F.col("_n_before") + F.col("_rank")).cast("int").alias("customer_order_number"),
        running.cast("decimal(38,2)").alias("customer_running_payment"),
        "order_status",
    )


def build_feature_tables(tables: Mapping[str, DataFrame], check: bool = True) -> dict[str, DataFrame]:
    """Order, customer and product features from one cleaned table set."""
    orders = build_order_features(tables, check=check)
    return {
        "order_features": orders,
        "customer_features": build_customer_features(tables["customers"], orders),
        "product_features": build_product_features(tables["products"], tables["order_items"],
                                                   tables["translation"], orders),
    }
