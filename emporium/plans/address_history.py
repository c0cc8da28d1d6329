"""The customer dimension with history: where each person had orders sent, and in which period."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.operators.runs import number_runs

PERSON, ZIP = "customer_unique_id", "customer_zip_code_prefix"


def customer_address_history(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """One row per person and period of orders to the same ZIP prefix, from cleaned tables.

    A person's orders count in order of purchase time, then order id. A return to a
    former ZIP starts a new period. Orders without a ZIP are left out. City and state
    are those of the period's last order.
    """
    bought = F.col("order_purchase_timestamp")
    sent = (orders.select("order_id", "customer_id", bought)
            .join(customers.where(F.col(ZIP).isNotNull() & F.col(PERSON).isNotNull()), "customer_id"))
    numbered = number_runs(sent, PERSON, ["order_purchase_timestamp", "order_id"], ZIP, "version")
    periods = numbered.groupBy(PERSON, "version").agg(F.struct(
        F.min(bought).alias("valid_from"), F.first(ZIP).alias(ZIP), F.count(F.lit(1)).alias("order_count"),
        F.max_by(F.struct("customer_city", "customer_state"), F.struct(bought, "order_id")).alias("place"),
    ).alias("period"))
    # Each period tells the one before it when it ended; a window would sort a busy person in one task.
    told = periods.select(PERSON, F.explode(F.array(
        F.struct("version", "period", F.lit(None).cast("timestamp_ntz").alias("valid_to")),
        F.struct((F.col("version") - 1).alias("version"), F.lit(None).cast(periods.schema["period"].dataType).alias("period"),
                 F.col("period.valid_from").cast("timestamp_ntz").alias("valid_to")))).alias("x"))
    closed = told.where("x.version > 0").groupBy(PERSON, "x.version").agg(
        F.max("x.period").alias("period"), F.max("x.valid_to").alias("valid_to"))
    return closed.select(
        PERSON, "version", f"period.{ZIP}", "period.place.customer_city", "period.place.customer_state",
        F.col("period.valid_from").cast("timestamp_ntz").alias("valid_from"), "valid_to",
        F.col("valid_to").isNull().alias("is_current"), "period.order_count")
