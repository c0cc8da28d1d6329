"""Runs of equal values in each key's ordered rows, also for keys that hold a large share of all rows.

A window over the key would sort all rows of a busy key in one task. Here the rows are
cut into ordered ranges of key and order columns, so a busy key spans several ranges.
Runs are numbered within each range. One row for each range then tells the next range
how the last one ended, and how many runs its first key already has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporium.session import ensure_checkpoint_dir


def number_runs(rows: DataFrame, key: str, order_by: Sequence[str], value: str, name: str) -> DataFrame:
    """Add column ``name``: 1 for a key's first run of equal ``value``, 2 for the next run, and so on.

    Null is a value like any other. ``order_by`` must order the rows of a key fully,
    or rows that tie may fall into either run.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    # Range bounds are sampled, so the cut is fixed once before it is read several times.
    ranged = (rows.repartitionByRange(key, *order_by).sortWithinPartitions(key, *order_by)
              .checkpoint(eager=True))
    placed = ranged.withColumns({"_range": F.spark_partition_id(), "_at": F.monotonically_increasing_id()})

    bounds = placed.groupBy("_range").agg(
        F.min_by(F.struct(F.col(key).alias("key")), "_at").alias("_first"),
        F.max_by(F.struct(F.col(key).alias("key"), F.col(value).alias("value")), "_at").alias("_last"))
    bounds = bounds.withColumn("_before", F.lag("_last").over(Window.orderBy("_range")))

    in_range = Window.partitionBy("_range", key).orderBy("_at")
    continues = F.when(F.row_number().over(in_range) > 1, F.lag(value).over(in_range).eqNullSafe(F.col(value))).otherwise(
        F.col("_before").isNotNull() & F.col("_before.key").eqNullSafe(F.col(key))
        & F.col("_before.value").eqNullSafe(F.col(value)))
    started = (placed.join(F.broadcast(bounds), "_range")
               .withColumn("_starts", F.when(continues, 0).otherwise(1))
               .withColumn("_run", F.sum("_starts").over(in_range.rowsBetween(Window.unboundedPreceding, 0))))

    # Only a range's first and last key can reach into another range: at most two rows for each range.
    at_bounds = F.col(key).eqNullSafe(F.col("_first.key")) | F.col(key).eqNullSafe(F.col("_last.key"))
    earlier = Window.partitionBy("_key").orderBy("_in").rowsBetween(Window.unboundedPreceding, -1)
    carried = (started.where(at_bounds).groupBy(F.col("_range").alias("_in"), F.col(key).alias("_key"))
               .agg(F.sum("_starts").alias("_n"))
               .select("_in", "_key", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_carried")))
    same = (F.col("_range") == F.col("_in")) & F.col(key).eqNullSafe(F.col("_key"))
    return started.join(F.broadcast(carried), same, "left").select(
        *rows.columns, (F.col("_run") + F.coalesce("_carried", F.lit(0))).cast("int").alias(name))
