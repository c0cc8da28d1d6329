"""Reconciliations: outputs tie to their sources before anything is published.

A reconciliation row is ``(check, actual, expected, passed)`` with amounts
as ``decimal(38,2)``. Every side of every check is a one-row aggregate used
as a scalar subquery, so all checks of a build are one plan and one action.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.schemas import RECONCILIATION_SCHEMA

MONEY_TOLERANCE = 0.01


class ReconciliationError(ValueError):
    """Raised when a reconciliation check fails."""


def _count(df: DataFrame) -> Column:
    return df.agg(F.count(F.lit(1))).scalar()


def _sum(df: DataFrame, column: str) -> Column:
    return df.agg(F.coalesce(F.sum(column), F.lit(0))).scalar()


def checks_frame(spark: SparkSession, checks: list[tuple[str, Column, Column, str]]) -> DataFrame:
    """Rows from ``(name, actual, expected, rule)``; rule is ``exact``, ``money`` or ``null_equal``."""
    one = spark.range(1)
    frames = []
    for name, actual, expected, rule in checks:
        a, e = actual.cast("decimal(38,2)"), expected.cast("decimal(38,2)")
        if rule == "money":
            passed = F.coalesce(F.abs(a - e) <= F.lit(MONEY_TOLERANCE), F.lit(False))
        elif rule == "null_equal":
            passed = a.eqNullSafe(e)
        else:
            passed = F.coalesce(a == e, F.lit(False))
        frames.append(one.select(F.lit(name).alias("check"), a.alias("actual"),
                                 e.alias("expected"), passed.alias("passed")))
    out = spark.createDataFrame([], RECONCILIATION_SCHEMA)
    for frame in frames:
        out = out.unionByName(frame)
    return out


def require_passed(checks: DataFrame) -> None:
    """Fail if any check failed; collects only the failed rows."""
    failed = checks.where(~F.col("passed")).collect()
    if failed:
        detail = "; ".join(f"{r['check']}: {r['actual']} vs {r['expected']}" for r in failed)
        raise ReconciliationError(f"reconciliation failed: {detail}")


def _key_set_equal(a: DataFrame, b: DataFrame, key: str) -> Column:
    left = a.select(key).distinct()
    right = b.select(key).distinct()
    missing = left.join(right, key, "left_anti").union(right.join(left, key, "left_anti"))
    return F.when(_count(missing) == 0, F.lit(1)).otherwise(F.lit(0))


def feature_checks(tables: Mapping[str, DataFrame], built: Mapping[str, DataFrame]) -> DataFrame:
    """The twenty checks of a feature build against its cleaned sources."""
    spark = tables["orders"].sparkSession
    orders, customers, products = (built["order_features"], built["customer_features"],
                                   built["product_features"])
    items, payments, reviews = tables["order_items"], tables["order_payments"], tables["order_reviews"]
    persons = tables["customers"].select("customer_unique_id").where(
        F.col("customer_unique_id").isNotNull()).distinct()
    pairs = items.select("product_id", "order_id").distinct()
    checks = [
        ("orders: row count", _count(orders), _count(tables["orders"].select("order_id").distinct()), "exact"),
        ("orders: full key population", _key_set_equal(orders, tables["orders"], "order_id"), F.lit(1), "exact"),
        ("customers: row count", _count(customers), _count(persons), "exact"),
        ("customers: full key population", _key_set_equal(customers, persons, "customer_unique_id"),
         F.lit(1), "exact"),
        ("products: row count", _count(products),
         _count(tables["products"].select("product_id").distinct()), "exact"),
        ("products: full key population", _key_set_equal(products, tables["products"], "product_id"),
         F.lit(1), "exact"),
        ("orders: item value", _sum(orders, "total_item_value"), _sum(items, "price"), "money"),
        ("orders: freight", _sum(orders, "total_freight"), _sum(items, "freight_value"), "money"),
        ("orders: payments", _sum(orders, "total_payment"), _sum(payments, "payment_value"), "money"),
        ("customers: spend", _sum(customers, "total_spend"), _sum(orders, "total_payment"), "money"),
        ("products: revenue", _sum(products, "revenue"), _sum(items, "price"), "money"),
        ("products: freight", _sum(products, "total_freight"), _sum(items, "freight_value"), "money"),
        ("orders: item count", _sum(orders, "item_count"), _count(items), "exact"),
        ("orders: payment count", _sum(orders, "payment_count"), _count(payments), "exact"),
        ("orders: review count", _count(orders.where(F.col("has_review"))), _count(reviews), "exact"),
        ("customers: order count", _sum(customers, "order_count"), _count(orders), "exact"),
        ("customers: item count", _sum(customers, "total_items_purchased"), _sum(orders, "item_count"),
         "exact"),
        ("customers: reviewed orders", _sum(customers, "reviewed_order_count"),
         _count(orders.where(F.col("review_score").isNotNull())), "exact"),
        ("products: units sold", _sum(products, "units_sold"), _count(items), "exact"),
        ("products: product/order pairs", _sum(products, "order_count"), _count(pairs), "exact"),
    ]
    return checks_frame(spark, checks)


def report_checks(selected: DataFrame, items: DataFrame, built: Mapping[str, DataFrame]) -> DataFrame:
    """Report revenues tie to the selected orders' items; monthly counts to orders; retention starts at 1."""
    spark = selected.sparkSession
    selected_items = items.join(selected.select("order_id"), "order_id", "left_semi")
    known_prices = _sum(selected_items, "price")
    checks = [(f"{name} revenue", _sum(built[name], "item_revenue"), known_prices, "money")
              for name in ["monthly_sales", "category_sales", "product_sales", "seller_performance",
                           "geography_performance"]]
    checks.append(("monthly order count", _sum(built["monthly_sales"], "order_count"),
                   _count(selected), "exact"))
    offset0 = built["customer_cohorts"].where(F.col("month_offset") == 0).agg(
        F.min("retention_rate")).scalar()
    checks.append(("retention offset 0", offset0, F.lit(1), "exact"))
    return checks_frame(spark, checks)


def cleaning_comparison(raw: Mapping[str, DataFrame], cleaned: Mapping[str, DataFrame]) -> DataFrame:
    """Per table and column: kept, added or removed, with null counts and row counts before and after."""
    spark = next(iter(raw.values())).sparkSession
    frames = []
    for label in raw:
        before, after = raw[label], cleaned[label]

        def nulls(df, side):
            stats = df.agg(F.count(F.lit(1)).alias("_rows"),
                           *[F.count_if(F.col(c).isNull()).alias(f"_n{i}")
                             for i, c in enumerate(df.columns)])
            return stats.select(F.col("_rows").alias(f"rows_{side}"), F.explode(F.array(*[
                F.struct(F.lit(c).alias("column"), F.col(f"_n{i}").alias(f"nulls_{side}"))
                for i, c in enumerate(df.columns)])).alias("_c")).select(f"rows_{side}", "_c.*")

        b, a = nulls(before, "before"), nulls(after, "after")
        rows_before, rows_after = _count(before), _count(after)
        frames.append(b.drop("rows_before").join(a.drop("rows_after"), "column", "full_outer").select(
            F.lit(label).alias("table"), "column",
            F.when(F.col("nulls_before").isNotNull() & F.col("nulls_after").isNotNull(), F.lit("kept"))
            .when(F.col("nulls_after").isNotNull(), F.lit("added")).otherwise(F.lit("removed"))
            .alias("status"),
            F.col("nulls_before").cast("long").alias("nulls_before"),
            F.col("nulls_after").cast("long").alias("nulls_after"),
            rows_before.cast("long").alias("rows_before"), rows_after.cast("long").alias("rows_after")))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def row_counts(raw: Mapping[str, DataFrame], cleaned: Mapping[str, DataFrame]) -> DataFrame:
    """Per table label: rows in and rows out of cleaning."""
    spark = next(iter(raw.values())).sparkSession
    one = spark.range(1)
    frames = [one.select(F.lit(label).alias("table"), _count(raw[label]).alias("rows_in"),
                         _count(cleaned[label]).alias("rows_out")) for label in raw]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
