"""Neighbouring rows in id order, without a single-task sort."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows in one range, about. It bounds what is sorted together, not what is processed.
RANGE_ROWS = 1_000
#: Most ranges, so that the list of borders stays small; beyond it ranges grow.
MOST_RANGES = 20_000
#: What a null id counts as: lower than any other.
LOWEST = -(1 << 63)


def _range_number(key: str, borders: list[int]) -> Column:
    """How many of the ascending ``borders`` the key has reached, by binary search."""
    if not borders:
        return F.lit(0)
    table = F.lit(np.array(borders, dtype=np.int64))
    steps = F.array(*(F.lit(1 << bit) for bit in reversed(range(len(borders).bit_length()))))
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(
        (at + step <= len(borders)) & (F.get(table, at + step - 1) <= F.col(key)), at + step).otherwise(at))


def descending_ranges(rows: DataFrame, id_column: str) -> DataFrame:
    """Deal rows into ranges of descending ids, each followed by the row that comes next.

    Returns the rows with ``key`` (the id, null as the lowest), ``range`` and
    ``is_next``, partitioned by range and sorted within it. Rows with ``is_next``
    are copies: the first of them is the row that follows the range; after the
    lowest range comes the highest row of all. Rows of equal id stay together, in
    the order of their text.
    """
    keyed = rows.withColumn("key", F.coalesce(F.col(id_column).cast("long"), F.lit(LOWEST)))
    ranges = min(MOST_RANGES, keyed.count() // RANGE_ROWS)
    shares = [i / ranges for i in range(1, ranges)]
    borders = sorted({int(x) for x in keyed.approxQuantile("key", shares, 1 / (4 * ranges))}) if shares else []
    keyed = keyed.withColumn("range", _range_number("key", borders))
    # One row for each range.
    tops = [(row["range"], row["top"]) for row in
            keyed.groupBy("range").agg(F.max("key").alias("top")).orderBy("range").collect()]
    follows = [(top, tops[(i + 1) % len(tops)][0]) for i, (_, top) in enumerate(tops)]
    firsts = rows.sparkSession.createDataFrame(follows, "key long, before int")
    own = F.struct(F.col("range"), F.lit(False).alias("is_next"))
    copy = F.when(F.col("before").isNotNull(), F.struct(F.col("before").alias("range"), F.lit(True).alias("is_next")))
    return (keyed.join(F.broadcast(firsts), "key", "left")
            .withColumn("_places", F.array_compact(F.array(own, copy))).drop("range", "before")
            .withColumn("_place", F.explode("_places"))
            .select("*", "_place.range", "_place.is_next").drop("_places", "_place")
            .repartition("range")
            .sortWithinPartitions("range", "is_next", F.desc("key"), "text"))
