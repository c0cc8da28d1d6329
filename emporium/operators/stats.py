"""Exact per-group order statistics that stay spill-safe under skew.

Spark's ``median``/``percentile`` aggregates hold every distinct value of a
group in one in-memory map on the final reducer. A ZIP prefix or seller that
holds a third of all rows would then have to fit in one task's heap. These
operators first count each (group, value) pair, which is a partial aggregate
spread over all tasks, and then read the order statistics off running counts
over sorted distinct values, sorting only small slices of a group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Values sampled for each range that a group is cut into.
PICKS = 16
#: Rows of a group that one task may sort.
WHOLE = 1_000_000


def range_edges(values: DataFrame, keys: Sequence[str], value: str, ranges: int) -> DataFrame:
    """Values (``_edges``) that cut the distinct values of each group into at most ``ranges + 1`` similar parts.

    The sample is picked by hash, so the same rows give the same edges in whatever order they
    arrive. Callers that read the edges twice rely on this.
    """
    picked = (values.withColumn("_hash", F.xxhash64(value))
              .groupBy(*keys, F.pmod("_hash", F.lit(PICKS * ranges)).alias("_slot"))
              .agg(F.min_by(value, "_hash").alias("_pick")))
    return (picked.groupBy(*keys).agg(F.sort_array(F.collect_list("_pick")).alias("_picks"))
            .select(*keys, F.filter("_picks", lambda _, i: i % PICKS == PICKS - 1).alias("_edges")))


def group_quantiles(df: DataFrame, keys: Sequence[str], value: str, probabilities: Sequence[float],
                    alias: str, ranges: int = 64, few_groups: bool = False) -> DataFrame:
    """Exact quantiles of ``value`` per group, as an array: interpolated at ``p * (n - 1)``.

    Null values are ignored; groups with no value are absent. The method is the same at
    every size. Values are first counted per (group, value). A bounded sample of those cuts
    each group into about ``ranges``, and the ranges' counts tell which of them hold the
    wanted positions. Only these are sorted, each in its own window partition.
    ``few_groups`` says that the groups are known to be few, such as the columns of a table;
    what is found for each of them is then sent to all tasks.
    """
    keys = list(keys)
    small = F.broadcast if few_groups else (lambda table: table)
    counted = (df.where(F.col(value).isNotNull()).select(*keys, F.col(value).cast("double").alias("_v"))
               .groupBy(*keys, "_v").agg(F.count(F.lit(1)).alias("_n")))
    edges = range_edges(counted, keys, "_v", ranges)
    ranged = counted.join(small(edges), keys).select(
        *keys, "_v", "_n", F.size(F.filter("_edges", lambda edge: edge < F.col("_v"))).alias("_range"))
    whole = Window.partitionBy(*keys)
    in_order = whole.orderBy("_range").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Each wanted position, and the values on both sides of it, as 0-based ranks.
    ranks = F.array_distinct(F.flatten(F.array(*(F.array(F.floor(p * (F.col("_total") - 1)), F.ceil(
        p * (F.col("_total") - 1))) for p in probabilities))))
    located = (ranged.groupBy(*keys, "_range").agg(F.sum("_n").alias("_in_range"))
               .withColumn("_end", F.sum("_in_range").over(in_order)).withColumn("_total", F.sum("_in_range").over(whole))
               .withColumn("_before", F.col("_end") - F.col("_in_range"))
               .withColumn("_ranks", F.filter(ranks, lambda rank: (rank >= F.col("_before")) & (rank < F.col("_end"))))
               .where(F.size("_ranks") > 0).select(*keys, "_range", "_before", "_total", "_ranks"))
    running = Window.partitionBy(*keys, "_range").orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    values = (ranged.join(small(located), [*keys, "_range"])
              .withColumn("_end", F.col("_before") + F.sum("_n").over(running))
              .select(*keys, "_total", "_v", F.explode(F.filter("_ranks", lambda rank: (
                  rank >= F.col("_end") - F.col("_n")) & (rank < F.col("_end")))).alias("_rank")))
    at = values.groupBy(*keys).agg(F.max("_total").alias("_total"), F.map_from_entries(
        F.collect_list(F.struct("_rank", "_v"))).alias("_at"))

    def between(p: float) -> Column:
        position = p * (F.col("_total") - 1)
        low, high = F.floor(position), F.ceil(position)
        return F.when(low == high, F.col("_at")[low]).otherwise(
            F.col("_at")[low] * (high - position) + F.col("_at")[high] * (position - low))

    return at.select(*keys, F.array(*(between(p) for p in probabilities)).alias(alias))


def group_median(df: DataFrame, keys: Sequence[str], value: str, alias: str, ranges: int = 64) -> DataFrame:
    """Median of ``value`` per group: the mean of the two middle values for an even count."""
    found = group_quantiles(df, keys, value, [0.5], "_median", ranges)
    return found.select(*keys, F.col("_median")[0].alias(alias))


def group_medians(df: DataFrame, keys: Sequence[str], values: Sequence[str], whole: int = WHOLE) -> DataFrame:
    """Median of each column in ``values`` per group, under the column's name; null where a column has no value.

    A group of up to ``whole`` rows is sorted in one piece. Larger groups can only be few;
    ``group_median`` takes them, which never sorts a group in one task. Rows with a null key
    are left out, and groups with no value at all are absent.
    """
    keys = list(keys)
    rows = (df.select(*keys, *(F.col(v).cast("double").alias(v) for v in values))
            .where(F.coalesce(*values).isNotNull()))
    for key in keys:
        rows = rows.where(F.col(key).isNotNull())
    large = F.broadcast(rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_size")).where(F.col("_size") > whole))
    group = Window.partitionBy(*keys)

    def is_middle(v: str) -> Column:
        position = F.row_number().over(group.orderBy(F.col(v).asc_nulls_last()))
        return F.abs(2 * position - F.count(v).over(group) - 1) <= 1

    def mean_of_middle(v: str) -> Column:
        middle = F.when(F.col(f"_{v}"), F.col(v))
        return (F.min(middle) * 0.5 + F.max(middle) * 0.5).alias(v)

    # Semi and anti joins would move into what ``rows`` are made from, and repeat it for every use.
    found = (rows.join(large, keys, "left").where(F.col("_size").isNull()).withColumns({f"_{v}": is_middle(v) for v in values})
             .groupBy(*keys).agg(*map(mean_of_middle, values)))
    # Unpivoted, since a filter on each column would keep them from sharing what ``rows`` are made from.
    cut = rows.join(large, keys).select(*keys, F.inline(F.array(*(
        F.struct(F.lit(v).alias("_field"), F.col(v).alias("_value")) for v in values))))
    of_large = group_median(cut, [*keys, "_field"], "_value", "_median").groupBy(*keys).agg(
        *(F.max(F.when(F.col("_field") == v, F.col("_median"))).alias(v) for v in values))
    return found.unionByName(of_large)


def group_mode(df: DataFrame, keys: Sequence[str], value: str, alias: str, weight: str | None = None) -> DataFrame:
    """Most frequent non-null ``value`` per group; ties go to the smallest value.

    Strings compare in code-point order. Groups with only nulls are absent. A row counts
    once, or as often as its ``weight`` says.
    """
    keys = list(keys)
    counted = (df.where(F.col(value).isNotNull())
               .groupBy(*keys, value).agg((F.sum(weight) if weight else F.count(F.lit(1))).alias("_n")))
    best = F.min(F.struct((-F.col("_n")).alias("_neg"), F.col(value).alias("_v")))
    return counted.groupBy(*keys).agg(best["_v"].alias(alias))
