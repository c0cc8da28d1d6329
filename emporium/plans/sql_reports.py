"""Parameterless SQL reports over the order metrics and the star schema.

The statements live as ``sql/<name>.sql`` files. Tables are passed to
``spark.sql`` as DataFrame arguments (``{order_metrics}`` and so on), so no
session-global view is registered and concurrent jobs cannot collide.
"""

from __future__ import annotations

from importlib import resources

from pyspark.sql import DataFrame, SparkSession


def statement(name: str) -> str:
    """The text of ``sql/<name>.sql``."""
    return (resources.files("emporium.plans") / "sql" / f"{name}.sql").read_text(encoding="utf-8")


def run(spark: SparkSession, name: str, **tables: DataFrame) -> DataFrame:
    """Run one SQL report with its input tables bound by name."""
    return spark.sql(statement(name), **tables)


def recent_deliveries(order_metrics: DataFrame) -> DataFrame:
    return run(order_metrics.sparkSession, "recent_deliveries", order_metrics=order_metrics)


def repeat_customers(order_metrics: DataFrame) -> DataFrame:
    return run(order_metrics.sparkSession, "repeat_customers", order_metrics=order_metrics)


def status_summary(order_metrics: DataFrame) -> DataFrame:
    return run(order_metrics.sparkSession, "status_summary", order_metrics=order_metrics)


def review_by_outcome(order_metrics: DataFrame) -> DataFrame:
    return run(order_metrics.sparkSession, "review_by_outcome", order_metrics=order_metrics)


def above_average_orders(order_metrics: DataFrame) -> DataFrame:
    return run(order_metrics.sparkSession, "above_average_orders", order_metrics=order_metrics)


def star_category_months(fact_order_items: DataFrame, dim_date: DataFrame,
                         dim_product: DataFrame) -> DataFrame:
    return run(fact_order_items.sparkSession, "star_category_months",
               fact_order_items=fact_order_items, dim_date=dim_date, dim_product=dim_product)


def report_twins(orders: DataFrame, enriched: DataFrame, sellers: DataFrame) -> dict[str, DataFrame]:
    """SQL forms of five DataFrame reports, for checking one against the other."""
    spark = orders.sparkSession
    return {
        "overview": run(spark, "overview", orders=orders),
        "monthly_sales": run(spark, "monthly_sales", orders=orders),
        "category_sales": run(spark, "category_sales", items=enriched),
        "seller_performance": run(spark, "seller_performance", items=enriched, sellers=sellers),
        "customer_cohorts": run(spark, "customer_cohorts", orders=orders),
    }
