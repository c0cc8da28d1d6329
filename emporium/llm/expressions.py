"""Small helpers for column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, even where ``use`` refers to it for each array element."""
    return F.transform(F.array(value), use)[0]


def computed(**columns: Column) -> Column:
    """Select several columns as computed once; later steps read them and do not compute them again."""
    return F.inline(F.array(F.struct(*(column.alias(name) for name, column in columns.items()))))


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """The running totals of an array under ``combine``, for example a sum or the greatest value so far.

    Each pass doubles how far a total reaches back, so long arrays take a few passes and
    not one copy for each element.
    """
    def totals(array: Column) -> Column:
        passes = F.ceil(F.log2(F.greatest(F.size(array), F.lit(1)).cast("double"))).cast("int")
        strides = F.transform(F.sequence(F.lit(0), passes), lambda step: F.pow(F.lit(2.0), step).cast("int"))
        return F.aggregate(strides, array, lambda found, stride: F.transform(found, lambda value, at: F.when(
            at >= stride, combine(F.get(found, at - stride), value)).otherwise(value)))

    return bound(values, totals)
