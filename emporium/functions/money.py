"""Money expressions. Amounts are exact cents (``decimal(18,2)``) after cleaning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from emporium.schemas import MONEY


def nan_to_null(col: Column | str) -> Column:
    """Treat a floating NaN as missing, as the source exports mean it."""
    col = F.col(col) if isinstance(col, str) else col
    return F.when(F.isnan(col), F.lit(None)).otherwise(col)


def to_money(col: Column | str) -> Column:
    """Cast a double amount to ``decimal(18,2)``; NaN and null become null."""
    return nan_to_null(col).cast(MONEY)


def mean_of(total: Column, count: Column) -> Column:
    """Exact sum over count as a double; null when nothing is known."""
    return F.try_divide(total.cast("double"), count.cast("double"))
