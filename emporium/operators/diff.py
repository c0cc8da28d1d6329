"""Key-matched comparison of two versions of a table.

``frame_diff`` returns one row per key and column that disagree, so equal
frames give an empty result and the mismatches themselves are the evidence.
It is a full outer join on the key; every compared column becomes one entry
of an array that is exploded and filtered, so the comparison is a single pass
whatever the number of columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

ABSOLUTE_TOLERANCE = 1e-8
RELATIVE_TOLERANCE = 1e-12


def _disagree(a: Column, e: Column, floating: bool) -> Column:
    one_null = a.isNull() != e.isNull()
    if floating:
        far = F.abs(a - e) > F.lit(ABSOLUTE_TOLERANCE) + F.lit(RELATIVE_TOLERANCE) * F.abs(e)
        nan_mismatch = F.isnan(a) != F.isnan(e)
        differ = F.coalesce(far | nan_mismatch, F.lit(False))
    else:
        differ = F.coalesce(a != e, F.lit(False))
    return one_null | (a.isNotNull() & e.isNotNull() & differ)


def frame_diff(actual: DataFrame, expected: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows (key..., column, actual, expected) where the frames disagree.

    Columns are those of ``expected``. Values are rendered as text. A key on
    one side only gives one row with column ``__row__``. Doubles agree within
    ``1e-8 + 1e-12 * |expected|``; null masks must match exactly.
    """
    keys = list(keys)
    columns = [c for c in expected.columns if c not in keys]
    a = actual.select(*keys, F.struct(*[F.col(c) for c in columns]).alias("_a"),
                      F.lit(True).alias("_in_a"))
    e = expected.select(*keys, F.struct(*[F.col(c) for c in columns]).alias("_e"),
                        F.lit(True).alias("_in_e"))
    joined = a.join(e, keys, "full_outer")
    entries, differs = [], F.lit(False)
    for c in columns:
        floating = isinstance(expected.schema[c].dataType, (DoubleType, FloatType))
        ac, ec = F.col(f"_a.{c}"), F.col(f"_e.{c}")
        bad = _disagree(ac, ec, floating)
        differs = differs | bad
        entries.append(F.struct(F.lit(c).alias("column"), bad.alias("bad"),
                                ac.cast("string").alias("actual"), ec.cast("string").alias("expected")))
    both = F.col("_in_a").isNotNull() & F.col("_in_e").isNotNull()
    row_entry = F.struct(F.lit("__row__").alias("column"), F.lit(True).alias("bad"),
                         F.when(F.col("_in_a").isNotNull(), F.lit("present")).alias("actual"),
                         F.when(F.col("_in_e").isNotNull(), F.lit("present")).alias("expected"))
    compared = F.when(both, F.array(*entries)).otherwise(F.array(row_entry))
    # Rows that agree are dropped before any value is rendered.
    return (joined.where(~both | differs).select(*keys, F.explode(compared).alias("_d"))
            .where(F.col("_d.bad"))
            .select(*keys, "_d.column", "_d.actual", "_d.expected"))
