"""Generic profiling operators: column profiles, histograms, frequency tables, crosstabs.

Each works on any table and returns a small DataFrame. A table profile is one
aggregate per table (distinct counts share one expand-and-combine pass) and one
selection of the medians of all its columns; nothing is collected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from emporium.operators.stats import group_quantiles

PROFILE_COLUMNS = ["table", "column", "data_type", "row_count", "null_count", "distinct_count",
                   "duplicate_rows", "mean", "stddev", "min", "median", "max"]


def table_profile(df: DataFrame, table: str, approx: bool = False) -> DataFrame:
    """One row per column: type, nulls, distinct values, duplicate rows and numeric statistics.

    Exact by default: distinct counts and an interpolated median over all
    values. ``approx`` swaps in HyperLogLog++ distinct counts (1% relative
    error) and a bounded-memory quantile sketch for the median; means, sums
    and standard deviations stay exact.
    """
    numeric = {f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)}
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(df.columns):
        col = F.col(c)
        aggs.append(F.count_if(col.isNull()).alias(f"_null{i}"))
        aggs.append((F.approx_count_distinct(col, 0.01) if approx else F.count_distinct(col))
                    .alias(f"_dist{i}"))
        if c in numeric:
            v = col.cast("double")
            aggs += [F.avg(v).alias(f"_mean{i}"), F.stddev_samp(v).alias(f"_sd{i}"),
                     F.min(v).alias(f"_min{i}"), F.max(v).alias(f"_max{i}")]
    stats = df.agg(*aggs)
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    duplicate_rows = groups.agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0))).scalar()

    def num(prefix: str, i: int, c: str) -> Column:
        return F.col(f"{prefix}{i}") if c in numeric else F.lit(None).cast("double")

    entries = F.array(*[F.struct(
        F.lit(c).alias("column"), F.lit(df.schema[c].dataType.simpleString()).alias("data_type"),
        F.col(f"_null{i}").cast("long").alias("null_count"),
        F.col(f"_dist{i}").cast("long").alias("distinct_count"),
        num("_mean", i, c).alias("mean"), num("_sd", i, c).alias("stddev"),
        num("_min", i, c).alias("min"),
        num("_max", i, c).alias("max")) for i, c in enumerate(df.columns)])
    found = stats.select(F.col("_rows").alias("row_count"), F.explode(entries).alias("_e")).select("row_count", "_e.*")
    return (found.join(_medians(df, sorted(numeric), approx), "column", "left")
            .select(F.lit(table).alias("table"), "column", "data_type", "row_count", "null_count", "distinct_count",
                    duplicate_rows.cast("long").alias("duplicate_rows"), "mean", "stddev", "min", "median", "max"))


def _medians(df: DataFrame, columns: Sequence[str], approx: bool) -> DataFrame:
    """The median of each column (``column``, ``median``), found for all columns at once."""
    if not columns:
        return df.sparkSession.createDataFrame([], "column string, median double")
    values = df.select(F.inline(F.array(*(F.struct(
        F.lit(c).alias("column"), F.col(f"`{c}`").cast("double").alias("value")) for c in columns))))
    if approx:
        return values.groupBy("column").agg(F.percentile_approx("value", 0.5, 10000).alias("median"))
    return group_quantiles(values, ["column"], "value", [0.5], "found", few_groups=True).select(
        "column", F.col("found")[0].alias("median"))


def histogram(values: DataFrame, column: str, bins: int = 50) -> DataFrame:
    """Equal-width bins ``0..bins-1`` between the minimum and maximum, empty bins included.

    A value ``v`` falls in ``lower <= v < upper``; the maximum goes to the last
    bin. When all values are equal, bin 0 holds them all. No values, no rows.
    """
    v = F.col(column).cast("double")
    known = values.where(v.isNotNull()).select(v.alias("_v"))
    bounds = known.agg(F.min("_v").alias("_lo"), F.max("_v").alias("_hi"))
    lo, hi = bounds.select("_lo").scalar(), bounds.select("_hi").scalar()
    width = (hi - lo) / F.lit(float(bins))
    index = F.when(hi == lo, F.lit(0)).otherwise(
        F.least(F.floor((F.col("_v") - lo) / width).cast("int"), F.lit(bins - 1)))
    counts = known.groupBy(index.alias("bin")).agg(F.count(F.lit(1)).alias("orders"))
    grid = bounds.where(F.col("_lo").isNotNull()).select(
        "_lo", "_hi", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    w = (F.col("_hi") - F.col("_lo")) / F.lit(float(bins))
    return (grid.join(counts, "bin", "left")
            .select(F.col("bin").cast("int").alias("bin"),
                    (F.col("_lo") + F.col("bin") * w).alias("lower"),
                    (F.col("_lo") + (F.col("bin") + 1) * w).alias("upper"),
                    F.coalesce("orders", F.lit(0).cast("long")).alias("orders"))
            .orderBy("bin"))


def frequencies(df: DataFrame, column: str, label: str) -> DataFrame:
    """(distribution, value, count) for the non-null values of one integral column."""
    return (df.where(F.col(column).isNotNull())
            .groupBy(F.col(column).cast("long").alias("value"))
            .agg(F.count(F.lit(1)).alias("count"))
            .select(F.lit(label).alias("distribution"), "value", "count"))


def null_crosstab(df: DataFrame, by: str, columns: Sequence[str]) -> DataFrame:
    """``by`` against "is null" for each column, with margins (null marks a margin)."""
    stacked = df.select(by, F.explode(F.array(*[
        F.struct(F.lit(c).alias("date_column"), F.col(c).isNull().alias("is_null"))
        for c in columns])).alias("_s")).select("_s.date_column", by, "_s.is_null")
    return (stacked.cube("date_column", by, "is_null")
            .agg(F.count(F.lit(1)).alias("orders"), F.grouping("date_column").alias("_g"))
            .where(F.col("_g") == 0).drop("_g"))
