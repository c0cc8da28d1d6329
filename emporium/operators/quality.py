"""Generic data-quality checks that return finding rows.

A finding is ``(table, check, column, count, percent, severity, message)``;
a passing check returns no row. ``percent`` is count over table rows times
100, rounded half-up to two places in exact decimal arithmetic.

Row-level rules (nulls, ranges, date order, formats) are fused: every rule on
one table becomes one ``count_if`` inside a single aggregate, so a table is
scanned once for all of them. Set-level rules (duplicates, keys, references,
outliers, spellings) are grouped aggregates or anti joins, each combining
partially on every task before its shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (DecimalType, FractionalType, IntegralType, StringType,
                               TimestampNTZType, TimestampType)

from emporium.functions.text import fold_text
from emporium.functions.times import lenient_timestamp
from emporium.operators.stats import group_quantiles
from emporium.schemas import FINDING_SCHEMA


def percent_of(count: Column, rows: Column) -> Column:
    """count / rows * 100 rounded half-up to 2 places; 0 for an empty table."""
    exact = F.try_divide(count.cast("decimal(38,0)") * F.lit(100), rows.cast("decimal(38,0)"))
    return F.coalesce(F.round(exact, 2).cast("double"), F.lit(0.0))


def shape_findings(df: DataFrame) -> DataFrame:
    """Select and cast the finding columns in their fixed order."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in FINDING_SCHEMA.fields])


def empty_findings(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], FINDING_SCHEMA)


def union_findings(spark: SparkSession, frames: Iterable[DataFrame]) -> DataFrame:
    """Stack finding frames; every producer here already returns the finding shape."""
    frames = list(frames)
    if not frames:
        return empty_findings(spark)
    out = frames[0]
    for frame in frames[1:]:
        out = out.union(frame)
    return out


@dataclass(frozen=True)
class RowRule:
    """A rule judged row by row: ``violation`` is true on an offending row."""

    check: str
    column: str
    severity: str
    violation: Column
    message: str


def row_rule_findings(df: DataFrame, table: str, rules: Sequence[RowRule]) -> DataFrame:
    """All row rules of one table in one aggregate, one finding per rule with count > 0."""
    spark = df.sparkSession
    if not rules:
        return empty_findings(spark)
    counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.count_if(F.coalesce(r.violation, F.lit(False))).alias(f"_r{i}")
                      for i, r in enumerate(rules)])
    entries = F.array(*[F.struct(F.lit(r.check).alias("check"), F.lit(r.column).alias("column"),
                                 F.lit(r.severity).alias("severity"),
                                 F.col(f"_r{i}").alias("count"), F.lit(r.message).alias("message"))
                        for i, r in enumerate(rules)])
    exploded = counts.select("_rows", F.explode(entries).alias("_f")).select("_rows", "_f.*")
    return shape_findings(exploded.where(F.col("count") > 0).select(
        F.lit(table).alias("table"), "check", "column", "count",
        percent_of(F.col("count"), F.col("_rows")).alias("percent"), "severity",
        F.format_string("%s: %d rows (%s)", F.col("message"), F.col("count"),
                        percent_of(F.col("count"), F.col("_rows")).cast("string")).alias("message")))


# -- row rules -----------------------------------------------------------------

def missing_rules(df: DataFrame, threshold: float = 0.0) -> list[RowRule]:
    """Null-share rules; thresholds above 0 are applied by ``missing_values``."""
    return [RowRule("missing_values", c, "warning", F.col(c).isNull(), f"{c} missing values")
            for c in df.columns]


def range_rule(column: str, min_value=None, max_value=None, severity: str = "error") -> RowRule:
    col = F.col(column)
    bad = F.lit(False)
    if min_value is not None:
        bad = bad | (col < F.lit(min_value))
    if max_value is not None:
        bad = bad | (col > F.lit(max_value))
    return RowRule("invalid_range", column, severity, bad,
                   f"{column} outside [{min_value}, {max_value}]")


def date_order_rule(earlier: str, later: str, severity: str = "error") -> RowRule:
    """Later strictly before earlier; null or unparseable values skip the row."""
    bad = lenient_timestamp(later) < lenient_timestamp(earlier)
    return RowRule("date_order", f"{earlier}, {later}", severity, bad,
                   f"{later} before {earlier}")


def null_foreign_key_rule(column: str) -> RowRule:
    return RowRule("null_foreign_key", column, "error", F.col(column).isNull(),
                   f"{column} relationship unknown")


def zip_format_rule(column: str) -> RowRule:
    """Not exactly five ASCII digits; a null counts as invalid."""
    bad = F.coalesce(~F.col(column).cast("string").rlike("^[0-9]{5}$"), F.lit(True))
    return RowRule("zip_format", column, "error", bad, f"{column} is not five digits")


# -- single checks ----------------------------------------------------------------

def missing_values(df: DataFrame, table: str, threshold: float = 0.0) -> DataFrame:
    """Warning per column whose null percentage is strictly above ``threshold``."""
    found = row_rule_findings(df, table, missing_rules(df))
    if threshold > 0:
        found = found.where(F.col("percent") > F.lit(threshold))
    return found


def duplicates(df: DataFrame, table: str) -> DataFrame:
    """Warning counting rows minus distinct rows over all columns; nulls compare equal."""
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    counts = groups.agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("_rows"),
                        F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).alias("count"))
    return shape_findings(counts.where(F.col("count") > 0).select(
        F.lit(table).alias("table"), F.lit("duplicates").alias("check"),
        F.lit("all").alias("column"), "count",
        percent_of(F.col("count"), F.col("_rows")).alias("percent"),
        F.lit("warning").alias("severity"),
        F.format_string("%d duplicate rows", F.col("count")).alias("message")))


def unique_values(df: DataFrame, table: str, key: Sequence[str]) -> DataFrame:
    """Errors ``null_key`` (rows with a null key part) and ``unique_values`` (repeats)."""
    key = list(key)
    any_null = F.lit(False)
    for c in key:
        any_null = any_null | F.col(c).isNull()
    groups = (df.groupBy(*key).agg(F.count(F.lit(1)).alias("_n"))
              .withColumn("_null", any_null))
    counts = groups.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).alias("_rows"),
        F.coalesce(F.sum(F.when(F.col("_null"), F.col("_n"))), F.lit(0)).alias("_nulls"),
        F.coalesce(F.sum(F.when(~F.col("_null"), F.col("_n") - 1)), F.lit(0)).alias("_repeats"))
    label = ",".join(key)
    entries = F.array(
        F.struct(F.lit("null_key").alias("check"), F.col("_nulls").alias("count"),
                 F.lit(f"{label} has null parts").alias("message")),
        F.struct(F.lit("unique_values").alias("check"), F.col("_repeats").alias("count"),
                 F.lit(f"{label} is not unique").alias("message")))
    rows = counts.select("_rows", F.explode(entries).alias("_f")).select("_rows", "_f.*")
    return shape_findings(rows.where(F.col("count") > 0).select(
        F.lit(table).alias("table"), "check", F.lit(label).alias("column"), "count",
        percent_of(F.col("count"), F.col("_rows")).alias("percent"),
        F.lit("error").alias("severity"), "message"))


_TYPE_FAMILIES = {
    "integer": (IntegralType,),
    "float": (FractionalType, DecimalType),
    "datetime": (TimestampType, TimestampNTZType),
    "text": (StringType,),
}


def data_type(df: DataFrame, table: str, column: str, expected: str) -> DataFrame:
    """``missing_column`` (count = all rows) or ``data_type`` (count = the column's nulls)."""
    spark = df.sparkSession
    if column not in df.columns:
        counts = df.agg(F.count(F.lit(1)).alias("count"))
        return shape_findings(counts.select(
            F.lit(table).alias("table"), F.lit("missing_column").alias("check"),
            F.lit(column).alias("column"), "count",
            percent_of(F.col("count"), F.col("count")).alias("percent"),
            F.lit("error").alias("severity"),
            F.lit(f"required column {column} is absent").alias("message")))
    actual = df.schema[column].dataType
    if isinstance(actual, _TYPE_FAMILIES[expected]):
        return empty_findings(spark)
    counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                    F.count_if(F.col(column).isNull()).alias("count"))
    return shape_findings(counts.select(
        F.lit(table).alias("table"), F.lit("data_type").alias("check"),
        F.lit(column).alias("column"), "count",
        percent_of(F.col("count"), F.col("_rows")).alias("percent"),
        F.lit("error").alias("severity"),
        F.lit(f"{column}: expected {expected}, found {actual.simpleString()}").alias("message")))


def value_range(df: DataFrame, table: str, column: str, min_value=None, max_value=None,
                severity: str = "error") -> DataFrame:
    """Non-null values below ``min_value`` or above ``max_value`` (inclusive bounds)."""
    return row_rule_findings(df, table, [range_rule(column, min_value, max_value, severity)])


def date_order(df: DataFrame, table: str, earlier: str, later: str,
               severity: str = "error") -> DataFrame:
    """Rows whose later time is strictly before the earlier one."""
    return row_rule_findings(df, table, [date_order_rule(earlier, later, severity)])


def spelling_counts(df: DataFrame, column: str) -> DataFrame:
    """Per raw spelling: its folded form, its rows, and how many spellings share the fold."""
    per_value = (df.where(F.col(column).isNotNull())
                 .groupBy(F.col(column).alias("spelling")).agg(F.count(F.lit(1)).alias("rows")))
    folded = per_value.withColumn("folded", fold_text("spelling"))
    sizes = folded.groupBy("folded").agg(F.count(F.lit(1)).alias("spellings"))
    return folded.join(sizes, "folded")


def categorical(df: DataFrame, table: str, column: str,
                allowed: Sequence[str] | None = None) -> DataFrame:
    """``invalid_category`` outside ``allowed``; ``inconsistent_category`` for colliding spellings."""
    spark = df.sparkSession
    counts = spelling_counts(df, column)
    rows = df.agg(F.count(F.lit(1))).scalar()
    frames = []
    if allowed is not None:
        bad = counts.where(~F.col("spelling").isin(list(allowed)))
        # Each task keeps its five first spellings only.
        examples = (bad.select("spelling").orderBy("spelling").limit(5)
                    .agg(F.sort_array(F.collect_list("spelling"))).scalar())
        invalid = bad.agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("count")).withColumn("_ex", examples)
        frames.append(shape_findings(invalid.withColumn("_rows", rows).where(F.col("count") > 0).select(
            F.lit(table).alias("table"), F.lit("invalid_category").alias("check"),
            F.lit(column).alias("column"), "count",
            percent_of(F.col("count"), F.col("_rows")).alias("percent"),
            F.lit("error").alias("severity"),
            F.format_string("%s: unexpected values, e.g. %s", F.lit(column),
                            F.array_join("_ex", ", ")).alias("message"))))
    incons = counts.where(F.col("spellings") > 1).agg(
        F.coalesce(F.sum("rows"), F.lit(0)).alias("count"))
    frames.append(shape_findings(incons.withColumn("_rows", rows).where(F.col("count") > 0).select(
        F.lit(table).alias("table"), F.lit("inconsistent_category").alias("check"),
        F.lit(column).alias("column"), "count",
        percent_of(F.col("count"), F.col("_rows")).alias("percent"),
        F.lit("warning").alias("severity"),
        F.lit(f"{column}: values with several spellings").alias("message"))))
    return union_findings(spark, frames)


def quartile_fences(df: DataFrame, column: str, factor: float, approx: bool) -> DataFrame:
    """One row: Q1, Q3 and the two fences over the non-null values of ``column``."""
    values = df.where(F.col(column).isNotNull()).select(F.lit(column).alias("_column"), F.col(column).cast("double").alias("v"))
    if approx:
        quart = values.agg(F.percentile_approx("v", [0.25, 0.75], 10000).alias("_q"))
    else:
        quart = group_quantiles(values, ["_column"], "v", [0.25, 0.75], "_q", few_groups=True)
    iqr = F.col("_q")[1] - F.col("_q")[0]
    return quart.select(F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("q3"),
                        (F.col("_q")[0] - F.lit(factor) * iqr).alias("lower"),
                        (F.col("_q")[1] + F.lit(factor) * iqr).alias("upper"))


def outliers(df: DataFrame, table: str, column: str, factor: float = 1.5,
             approx: bool = False) -> DataFrame:
    """Warning counting values strictly outside the interquartile fences.

    Exact quartiles interpolate between order statistics at ``p*(n-1)``;
    ``approx`` uses a bounded-memory sketch instead, for very large columns.
    The fences are a one-row scalar subquery, so the count stays one plan.
    """
    fences = quartile_fences(df, column, factor, approx)
    lower = fences.select("lower").scalar()
    upper = fences.select("upper").scalar()
    v = F.col(column).cast("double")
    counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                    F.count_if((v < lower) | (v > upper)).alias("count"))
    return shape_findings(counts.where(F.col("count") > 0).select(
        F.lit(table).alias("table"), F.lit("outliers").alias("check"),
        F.lit(column).alias("column"), "count",
        percent_of(F.col("count"), F.col("_rows")).alias("percent"),
        F.lit("warning").alias("severity"),
        F.format_string("%s outside the fences (factor %s)", F.lit(column),
                        F.lit(str(factor))).alias("message")))


def referential(child: DataFrame, parent: DataFrame, child_table: str, child_column: str,
                parent_column: str | None = None, parent_table: str = "parent") -> DataFrame:
    """Error counting child rows whose non-null key has no parent (repeats each count)."""
    parent_column = parent_column or child_column
    keys = parent.select(F.col(parent_column).alias("_k")).where(F.col("_k").isNotNull()).distinct()
    children = child.select(F.col(child_column).alias("_k"))
    orphans = (children.where(F.col("_k").isNotNull()).join(keys, "_k", "left_anti")
               .agg(F.count(F.lit(1)).alias("count")))
    rows = child.agg(F.count(F.lit(1))).scalar()
    return shape_findings(orphans.withColumn("_rows", rows).where(F.col("count") > 0).select(
        F.lit(child_table).alias("table"), F.lit("referential_integrity").alias("check"),
        F.lit(child_column).alias("column"), "count",
        percent_of(F.col("count"), F.col("_rows")).alias("percent"),
        F.lit("error").alias("severity"),
        F.lit(f"{child_table}.{child_column} not found in {parent_table}.{parent_column}")
        .alias("message")))


def childless_parents(parent: DataFrame, child: DataFrame, parent_table: str, column: str,
                      child_column: str | None = None, severity: str = "warning") -> DataFrame:
    """Parent rows with no child row (for example products never sold)."""
    child_column = child_column or column
    keys = child.select(F.col(child_column).alias("_k")).where(F.col("_k").isNotNull()).distinct()
    lonely = (parent.select(F.col(column).alias("_k")).join(keys, "_k", "left_anti")
              .agg(F.count(F.lit(1)).alias("count")))
    rows = parent.agg(F.count(F.lit(1))).scalar()
    return shape_findings(lonely.withColumn("_rows", rows).where(F.col("count") > 0).select(
        F.lit(parent_table).alias("table"), F.lit("unreferenced_parent").alias("check"),
        F.lit(column).alias("column"), "count",
        percent_of(F.col("count"), F.col("_rows")).alias("percent"),
        F.lit(severity).alias("severity"),
        F.lit(f"{parent_table}.{column} rows without children").alias("message")))


class QualityGateError(ValueError):
    """Raised when a findings table holds an error."""


def require_quality(findings: DataFrame) -> None:
    """Fail if any finding is an error; warnings pass. Collects only the error rows."""
    errors = findings.where(F.col("severity") == "error").select(
        "table", "check", "column", "count").limit(100).collect()
    if errors:
        detail = "; ".join(f"{r['table']}.{r['column']} {r['check']} ({r['count']})" for r in errors)
        raise QualityGateError(f"quality gate failed: {detail}")
