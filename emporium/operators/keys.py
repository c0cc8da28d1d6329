"""Dense surrogate keys numbered 1..n in natural-key order, without a single-task sort.

``row_number() over (order by key)`` with no partition moves every row into
one task. Instead the distinct keys are range-partitioned on the natural key,
sorted within partitions and checkpointed (range bounds come from sampling,
so the partitioning must be fixed once before it is read twice). On the
checkpointed rows, ``monotonically_increasing_id`` is the partition index in
the upper bits and the row's position in its partition in the lower 33 bits,
so each row's local rank needs no further shuffle or sort. The per-partition
counts, one row per partition and therefore of a known small size, give every
partition its offset. The result equals the global ``row_number`` and two
refreshes of the same input give the same keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporium.session import ensure_checkpoint_dir


def dense_keys(keys: DataFrame, order_by: Sequence[str], key_name: str) -> DataFrame:
    """Number the (already distinct, non-null) rows of ``keys`` 1..n by ``order_by``."""
    order_by = list(order_by)
    ensure_checkpoint_dir(keys.sparkSession)
    ranged = (keys.repartitionByRange(*order_by)
              .sortWithinPartitions(*order_by)
              .checkpoint(eager=True))
    positioned = ranged.select(
        "*", F.spark_partition_id().alias("_pid"),
        F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1).alias("_local"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (positioned.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
               .withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
               .select("_pid", "_offset"))
    return (positioned.join(F.broadcast(offsets), "_pid")
            .withColumn(key_name, (F.col("_offset") + F.col("_local") + 1).cast("long"))
            .drop("_pid", "_offset", "_local"))
