"""Business reports over a selection of orders.

Every report takes an already filtered order population (``select_orders``
over ``order_features``), so "first purchase" and "repeat" are relative to
that selection. Ratings of a category, product or seller count an order once
however many units it holds: a two-level aggregate over distinct (entity,
order) pairs. Windows without a partition only run over small aggregates
(months, categories, cohorts), never over orders or items.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporium.functions.money import mean_of
from emporium.functions.times import month_start


def _zero() -> F.Column:
    return F.lit(0).cast("long")


def select_orders(orders: DataFrame, statuses: Sequence[str] | None = None,
                  start: dt.date | str | None = None, end: dt.date | str | None = None) -> DataFrame:
    """Orders whose status is in ``statuses`` and whose purchase day is in [start, end].

    ``None`` statuses means every status; an empty list selects nothing. The
    bounds compare the raw purchase time (``>= start`` and ``< end + 1 day``)
    so the filter reaches the Parquet scan.
    """
    selected = orders
    if statuses is not None:
        selected = selected.where(F.col("order_status").isin(list(statuses)) if statuses
                                  else F.lit(False))
    ts = F.col("order_purchase_timestamp")
    if start is not None:
        selected = selected.where(ts >= F.to_timestamp_ntz(F.lit(str(start))))
    if end is not None:
        upper = F.to_timestamp_ntz(F.date_add(F.lit(str(end)).cast("date"), 1).cast("string"))
        selected = selected.where(ts < upper)
    return selected


def _outcome() -> F.Column:
    return (F.when(F.col("is_late"), F.lit("late"))
            .when(~F.col("is_late"), F.lit("on_time"))
            .otherwise(F.lit("unknown")))


def overview(orders: DataFrame) -> DataFrame:
    """Always one row: counts, money, review and late rates, and the repeat share.

    Per-person partial sums are rolled up in a second aggregate, so the
    distinct person count and the repeat share come from one pass.
    """
    per_person = orders.groupBy("customer_unique_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("total_item_value").alias("items"),
        F.sum("total_freight").alias("freight"),
        F.sum("total_payment").alias("payments"),
        F.count("total_payment").alias("known_payments"),
        F.sum("review_score").alias("score_sum"),
        F.count("review_score").alias("reviewed"),
        F.count_if(F.col("is_late")).alias("late"),
        F.count("is_late").alias("known_outcomes"),
    )
    person = F.col("customer_unique_id")
    rolled = per_person.agg(
        F.coalesce(F.sum("n"), _zero()).alias("order_count"),
        F.count(person).alias("customer_count"),
        F.sum("items").cast("decimal(38,2)").alias("item_revenue"),
        F.sum("freight").cast("decimal(38,2)").alias("freight"),
        F.sum("payments").cast("decimal(38,2)").alias("payments"),
        mean_of(F.sum("payments"), F.sum("known_payments")).alias("average_order_value"),
        F.coalesce(F.sum("known_payments"), _zero()).alias("known_payment_orders"),
        mean_of(F.sum("score_sum"), F.sum("reviewed")).alias("average_review_score"),
        F.coalesce(F.sum("reviewed"), _zero()).alias("reviewed_orders"),
        mean_of(F.sum("late"), F.sum("known_outcomes")).alias("late_delivery_rate"),
        F.coalesce(F.sum("known_outcomes"), _zero()).alias("known_delivery_outcomes"),
        mean_of(F.count_if(person.isNotNull() & (F.col("n") > 1)), F.count(person))
        .alias("repeat_customer_rate"),
    )
    return rolled


def monthly_sales(orders: DataFrame) -> DataFrame:
    """Per purchase month: orders, buyers, money, reviews, growth and running revenue.

    Growth compares with the previous observed month; no empty months are added.
    """
    monthly = (orders.withColumn("month", month_start("order_purchase_timestamp"))
               .groupBy("month").agg(
                   F.count(F.lit(1)).alias("order_count"),
                   F.count_distinct("customer_unique_id").alias("customer_count"),
                   mean_of(F.sum("total_payment"), F.count("total_payment")).alias("average_order_value"),
                   F.count("review_score").alias("reviewed_orders"),
                   mean_of(F.sum("review_score"), F.count("review_score")).alias("average_review_score"),
                   F.sum("total_item_value").cast("decimal(38,2)").alias("item_revenue"),
                   F.sum("total_freight").cast("decimal(38,2)").alias("freight"),
                   F.sum("total_payment").cast("decimal(38,2)").alias("payments")))
    by_month = Window.orderBy("month")
    running = by_month.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    previous = F.lag("order_count").over(by_month)
    return monthly.select(
        "month", "order_count", "customer_count", "average_order_value", "reviewed_orders",
        "average_review_score", "item_revenue", "freight", "payments",
        (F.try_divide(F.col("order_count").cast("double"), previous.cast("double")) - 1)
        .alias("order_growth_rate"),
        F.sum("item_revenue").over(running).cast("decimal(38,2)").alias("running_item_revenue"),
    )


def enriched_items(orders: DataFrame, items: DataFrame, products: DataFrame,
                   translation: DataFrame) -> DataFrame:
    """Items of the selected orders with buyer, review, outcome and display category."""
    order_cols = orders.select("order_id", "customer_unique_id", "review_score",
                               "delivery_duration_days", "is_late")
    names = translation.select("product_category_name", "product_category_name_english")
    catalog = (products.select("product_id", "product_category_name")
               .join(names, "product_category_name", "left"))
    return (items.join(order_cols, "order_id", "inner")
            .join(catalog, "product_id", "left")
            .select("order_id", "order_item_id", "product_id", "seller_id", "price",
                    "freight_value", "customer_unique_id", "review_score",
                    "delivery_duration_days", "is_late",
                    F.coalesce("product_category_name_english", "product_category_name",
                               F.lit("unknown")).alias("category")))


def _rating_once_per_order(enriched: DataFrame, entity: str) -> DataFrame:
    return (enriched.where(F.col("review_score").isNotNull())
            .select(entity, "order_id", "review_score").distinct()
            .groupBy(entity).agg(
                mean_of(F.sum("review_score"), F.count(F.lit(1))).alias("average_review_score"),
                F.count(F.lit(1)).alias("reviewed_orders")))


def category_sales(enriched: DataFrame) -> DataFrame:
    """Per display category: units, orders, money and a once-per-order rating, with a revenue rank."""
    sales = enriched.groupBy("category").agg(
        F.count(F.lit(1)).alias("units"),
        F.count_distinct("order_id").alias("order_count"),
        F.sum("price").alias("item_revenue"),
        F.sum("freight_value").alias("freight"))
    rated = _rating_once_per_order(enriched, "category")
    ranked = Window.orderBy(F.col("item_revenue").desc_nulls_last())
    return (sales.join(rated, "category", "left")
            .select("category", "units", "order_count", "item_revenue", "freight",
                    "average_review_score",
                    F.coalesce("reviewed_orders", _zero()).alias("reviewed_orders"),
                    F.dense_rank().over(ranked).alias("revenue_rank"))
            .orderBy(F.col("item_revenue").desc_nulls_last(), "category"))


def product_sales(enriched: DataFrame) -> DataFrame:
    """Per sold product: units, orders, category, price, revenue and a once-per-order rating."""
    sales = enriched.groupBy("product_id", "category").agg(
        F.count(F.lit(1)).alias("units"),
        F.count_distinct("order_id").alias("order_count"),
        mean_of(F.sum("price"), F.count("price")).alias("average_price"),
        F.sum("price").alias("item_revenue"))
    rated = _rating_once_per_order(enriched, "product_id")
    return (sales.join(rated, "product_id", "left")
            .select("product_id", "units", "order_count", "category", "average_price",
                    "item_revenue", "average_review_score",
                    F.coalesce("reviewed_orders", _zero()).alias("reviewed_orders"))
            .orderBy(F.col("units").desc(), "product_id"))


def seller_performance(enriched: DataFrame, sellers: DataFrame) -> DataFrame:
    """Per seller: item money, and once-per-order delivery, lateness and rating."""
    items = enriched.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("units"),
        F.sum("price").alias("item_revenue"),
        F.sum("freight_value").alias("freight"))
    per_order = (enriched.select("seller_id", "order_id", "delivery_duration_days", "is_late",
                                 "review_score").distinct()
                 .groupBy("seller_id").agg(
                     F.count(F.lit(1)).alias("order_count"),
                     mean_of(F.sum("delivery_duration_days"), F.count("delivery_duration_days"))
                     .alias("average_delivery_days"),
                     mean_of(F.count_if(F.col("is_late")), F.count("is_late")).alias("late_delivery_rate"),
                     F.count("is_late").alias("known_delivery_outcomes"),
                     mean_of(F.sum("review_score"), F.count("review_score")).alias("average_review_score")))
    place = sellers.select("seller_id", "seller_city", "seller_state")
    return (items.join(per_order, "seller_id", "left").join(place, "seller_id", "left")
            .select("seller_id", "units", "item_revenue", "freight", "order_count",
                    "average_delivery_days", "late_delivery_rate", "known_delivery_outcomes",
                    "average_review_score", "seller_city", "seller_state")
            .orderBy(F.col("item_revenue").desc_nulls_last(), "seller_id"))


def _person_months(orders: DataFrame) -> DataFrame:
    return (orders.where(F.col("customer_unique_id").isNotNull())
            .select("customer_unique_id", month_start("order_purchase_timestamp").alias("month"))
            .distinct())


def customer_activity(orders: DataFrame) -> DataFrame:
    """Per purchase month: active, new and returning persons within the selection."""
    active = _person_months(orders)
    first = active.groupBy("customer_unique_id").agg(F.min("month").alias("first_month"))
    return (active.join(first, "customer_unique_id")
            .groupBy("month").agg(
                F.count(F.lit(1)).alias("customers"),
                F.count_if(F.col("month") == F.col("first_month")).alias("new_customers"))
            .withColumn("returning_customers", F.col("customers") - F.col("new_customers"))
            .orderBy("month"))


def customer_cohorts(orders: DataFrame) -> DataFrame:
    """Monthly acquisition cohorts with retention per month offset, inactive months as zero.

    Offsets run from 0 to the last purchase month of the whole selection. Everyone
    in a cohort buys in its first month, so the count at offset 0 is its size. The
    counts of a cohort, one for each month at most, are kept as a map and the gaps
    filled from it.
    """
    first = F.min("month").over(Window.partitionBy("customer_unique_id"))
    counted = (_person_months(orders).select("month", first.alias("cohort_month"))
               .groupBy("cohort_month", F.months_between("month", "cohort_month").cast("int").alias("month_offset"))
               .agg(F.count(F.lit(1)).alias("customers")))
    last_month = F.max(F.max(F.add_months("cohort_month", F.col("month_offset")))).over(Window.partitionBy())
    customers = F.coalesce(F.try_element_at("by_offset", F.col("month_offset")), _zero())
    return (counted.groupBy("cohort_month").agg(
                F.map_from_entries(F.collect_list(F.struct("month_offset", "customers"))).alias("by_offset"),
                last_month.alias("last_month"))
            .select("cohort_month", "by_offset", F.explode(F.sequence(
                F.lit(0), F.months_between("last_month", "cohort_month").cast("int"))).alias("month_offset"))
            .select("cohort_month", "month_offset", customers.alias("customers"),
                    F.col("by_offset")[0].alias("cohort_size"),
                    mean_of(customers, F.col("by_offset")[0]).alias("retention_rate"))
            .orderBy("cohort_month", "month_offset"))


def customer_rfm(orders: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Per person: frequency, last purchase, monetary value and recency in days.

    ``as_of`` defaults to the day after the latest purchase date in the
    selection; the default is a scalar subquery, so the plan stays lazy.
    """
    people = (orders.where(F.col("customer_unique_id").isNotNull())
              .groupBy("customer_unique_id").agg(
                  F.count(F.lit(1)).alias("frequency"),
                  F.max("order_purchase_timestamp").alias("last_purchase"),
                  F.sum("total_payment").cast("decimal(38,2)").alias("monetary")))
    if as_of is None:
        reference = F.date_add(orders.agg(F.max(F.to_date("order_purchase_timestamp"))).scalar(), 1)
    else:
        reference = F.lit(str(as_of)).cast("date")
    recency = F.datediff(reference, F.to_date("last_purchase"))
    guarded = F.when(recency < 0, F.raise_error(F.lit(
        "as_of is earlier than a last purchase date"))).otherwise(recency)
    return people.select("customer_unique_id", "frequency", "last_purchase", "monetary",
                         guarded.cast("int").alias("recency_days"))


def geography_performance(orders: DataFrame) -> DataFrame:
    """Per customer state, a null state forming its own row."""
    return (orders.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.count_distinct("customer_unique_id").alias("customer_count"),
        mean_of(F.sum("delivery_duration_days"), F.count("delivery_duration_days"))
        .alias("average_delivery_days"),
        mean_of(F.count_if(F.col("is_late")), F.count("is_late")).alias("late_delivery_rate"),
        F.count("is_late").alias("known_delivery_outcomes"),
        mean_of(F.sum("review_score"), F.count("review_score")).alias("average_review_score"),
        F.sum("total_item_value").cast("decimal(38,2)").alias("item_revenue"),
        F.sum("total_freight").cast("decimal(38,2)").alias("freight"))
        .orderBy(F.col("order_count").desc(), "customer_state"))


def review_delivery(orders: DataFrame) -> DataFrame:
    """Review volume, score and comments by delivery outcome."""
    return (orders.withColumn("delivery_outcome", _outcome())
            .groupBy("delivery_outcome").agg(
                F.count(F.lit(1)).alias("order_count"),
                F.count("review_score").alias("reviewed_orders"),
                mean_of(F.sum("review_score"), F.count("review_score")).alias("average_review_score"),
                F.count_if(F.col("has_comment")).alias("commented_reviews"),
                F.count("has_comment").alias("known_comment_indicators"))
            .orderBy("delivery_outcome"))


def delivered_monthly(order_totals: DataFrame) -> DataFrame:
    """Delivered orders per purchase month with revenue, payments and running revenue."""
    monthly = (order_totals.where(F.col("order_status") == "delivered")
               .withColumn("month", month_start("order_purchase_timestamp"))
               .groupBy("month").agg(
                   F.count(F.lit(1)).alias("order_count"),
                   F.sum("total_item_value").cast("decimal(38,2)").alias("item_revenue"),
                   F.sum("total_payment").cast("decimal(38,2)").alias("payments")))
    running = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.withColumn(
        "running_item_revenue", F.sum("item_revenue").over(running).cast("decimal(38,2)"))


def retention_matrix(cohorts: DataFrame) -> DataFrame:
    """Cohort by month-offset grid of retention rates; future cells are null.

    The offsets are a small set (months), so the pivot's distinct-value pass
    is cheap; columns are named ``m0``, ``m1`` ...
    """
    offsets = sorted(r[0] for r in cohorts.select("month_offset").distinct().collect())
    wide = (cohorts.groupBy("cohort_month").pivot("month_offset", offsets)
            .agg(F.first("retention_rate")))
    return wide.select("cohort_month", *[F.col(str(o)).alias(f"m{o}") for o in offsets]) \
        .orderBy("cohort_month")


def leaderboards(categories: DataFrame, products: DataFrame, sellers: DataFrame,
                 top_categories: int = 15, top_products: int = 10, top_sellers: int = 15) -> DataFrame:
    """Top categories and sellers by revenue and top products by units, one row per rank."""
    def board(name, df, entity, order, k):
        top = df.orderBy(*order).limit(k)
        rank = Window.orderBy(*order)
        return top.select(F.lit(name).alias("board"), F.row_number().over(rank).alias("rank"),
                          F.col(entity).cast("string").alias("entity"), "units", "item_revenue")
    return (board("categories", categories, "category",
                  [F.col("item_revenue").desc_nulls_last(), F.col("category")], top_categories)
            .unionByName(board("products", products, "product_id",
                               [F.col("units").desc(), F.col("product_id")], top_products))
            .unionByName(board("sellers", sellers, "seller_id",
                               [F.col("item_revenue").desc_nulls_last(), F.col("seller_id")],
                               top_sellers)))


REPORT_NAMES = ["overview", "monthly_sales", "category_sales", "product_sales",
                "seller_performance", "customer_activity", "customer_cohorts", "customer_rfm",
                "geography_performance", "review_delivery"]


def build_reports(orders: DataFrame, items: DataFrame, products: DataFrame, translation: DataFrame,
                  sellers: DataFrame, statuses=None, start=None, end=None) -> dict[str, DataFrame]:
    """Select orders once and return the ten business reports as lazy plans."""
    selected = select_orders(orders, statuses, start, end)
    enriched = enriched_items(selected, items, products, translation)
    return {
        "overview": overview(selected),
        "monthly_sales": monthly_sales(selected),
        "category_sales": category_sales(enriched),
        "product_sales": product_sales(enriched),
        "seller_performance": seller_performance(enriched, sellers),
        "customer_activity": customer_activity(selected),
        "customer_cohorts": customer_cohorts(selected),
        "customer_rfm": customer_rfm(selected),
        "geography_performance": geography_performance(selected),
        "review_delivery": review_delivery(selected),
    }
