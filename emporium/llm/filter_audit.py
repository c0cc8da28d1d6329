"""How filters that run one after another share the work of removing documents.

What a filter removes depends on which filters ran before it, but not on their order. The
sets of filters applied so far form a lattice, and each order of the filters is a path
through it. Documents are counted once for each set of filters that they fail, and these
few counts say what every edge of the lattice removes. The number of paths that reach an
edge, times the number that lead on from it, is the number of orders in which the edge
occurs. Weighting edges so gives each filter's removals over all orders (its Shapley
value, times the number of orders); the steps of one order are read off the same edges.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporium.llm.expressions import bound

#: The filters of :func:`text_failures`, in the order of their bits, and the filter for copies.
TEXT_FILTERS, COPY_FILTER = "ABCD", "E"


def text_failures(text: Column) -> Column:
    """Which filters a text fails, as bits: A short, B repetitive, C shouting, D symbols. Null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(text, "[ \\t\\n\\x0B\\f\\r]+"), lambda word: word != "")
    return (bound(words, lambda found: F.when(F.size(found) < 100, 1).otherwise(0)
                  + F.when(100 * F.size(F.array_distinct(found)) < 80 * F.size(found), 2).otherwise(0))
            + F.when(100 * F.regexp_count(text, F.lit("[A-Z]")) > 10 * F.length(text), 4).otherwise(0)
            + F.when(text.rlike("[#$%&*|]"), 8).otherwise(0))


def count_failures(docs: DataFrame, marks: DataFrame, failed: Column, copy_bit: int, part: Column,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Count the documents of each part by the set of filters that they fail.

    ``failed`` holds a document's failures as bits and depends on its text alone.
    ``copy_bit`` is added for a text that also occurs under a smaller id; a null id has no
    smaller one and is not smaller than any. Every other column of ``marks`` is a mark: the
    marked documents, where it is 1 for their id, are counted as well.

    Returns ``part``, ``failed``, ``documents`` and a count named for each mark.
    """
    names = [name for name in marks.columns if name != id_column]
    bits = [f"mark_{i}" for i in range(len(names))]
    known = marks.groupBy(F.col(id_column).alias("id")).agg(
        *(F.max((F.col(name) == 1).cast("int")).alias(bit) for name, bit in zip(names, bits, strict=True)))
    rows = docs.select(
        F.col(id_column).alias("id"), part.alias("part"), failed.alias("failed"),
        F.unhex(F.sha2(F.coalesce(F.col(text_column), F.lit("")).cast("binary"), 256)).alias("text"))
    kind = ["text", "part", "failed", *bits]
    # Rows of one kind are counted before equal texts meet, so that a frequent text is a few rows by then.
    kinds = (rows.join(known, "id", "left").withColumns({bit: F.coalesce(bit, F.lit(0)) for bit in bits})
             .groupBy("id", *kind).agg(F.count(F.lit(1)).alias("n"))
             .groupBy(*kind).agg(F.sum("n").alias("n"), F.min("id").alias("first"), F.min_by("n", "id").alias("n_first"),
                                 F.sum(F.when(F.col("id").isNull(), F.col("n")).otherwise(0)).alias("n_null")))
    smallest = F.min("first").over(Window.partitionBy("text"))
    judged = kinds.withColumn("pass", F.col("n_null") + F.when(F.col("first") == smallest, F.col("n_first")).otherwise(0))
    return (judged.select("part", *bits, F.inline(F.array(
                F.struct(F.col("failed"), F.col("pass").alias("n")),
                F.struct((F.col("failed") + copy_bit).alias("failed"), (F.col("n") - F.col("pass")).alias("n")))))
            .groupBy("part", "failed").agg(F.sum("n").alias("documents"), *(
                F.sum(F.col("n") * F.col(bit)).alias(name) for name, bit in zip(names, bits, strict=True))))


def path_counts(filters: int) -> tuple[list[int], list[int]]:
    """For each set of filters (as bits): how many orders lead to it, and how many lead on to the full set."""
    states = range(1 << filters)
    before, after = [0] * len(states), [0] * len(states)
    before[0] = after[-1] = 1
    for state in states:
        for bit in (1 << i for i in range(filters)):
            if state & bit:
                before[state] += before[state ^ bit]
    for state in reversed(states):
        for bit in (1 << i for i in range(filters)):
            if not state & bit:
                after[state] += after[state | bit]
    return before, after


def _lattice(spark: SparkSession, filters: int) -> DataFrame:
    """For each edge and each set of failed filters: what happens there to the documents that fail them."""
    before, after = path_counts(filters)
    rows = []
    for state in range(1 << filters):
        for bit in (1 << i for i in range(filters)):
            if not state & bit:
                orders = before[state] * after[state | bit]
                rows += [(failed, state, bit, orders, int(not failed & (state | bit)),
                          int(bool(failed & bit and not failed & state)), int(bool(failed & bit and failed & state)),
                          int(failed == bit)) for failed in range(1 << filters)]
    return spark.createDataFrame(rows, "failed int, state int, bit int, orders long, kept int, removed int, "
                                       "redundant int, unique_fails int")


def _steps(spark: SparkSession, filters: Sequence[str]) -> DataFrame:
    """The edges that each order of the filters goes through."""
    rows = []
    for order in permutations(range(len(filters))):
        state = 0
        for step, i in enumerate(order, 1):
            rows.append(("".join(filters[k] for k in order), step, state, 1 << i))
            state |= 1 << i
    return spark.createDataFrame(rows, "filter_order string, step int, state int, bit int")


def audit_orders(counts: DataFrame, filters: Sequence[str]) -> DataFrame:
    """What each step of each order of the filters does in each part.

    ``counts`` comes from :func:`count_failures`, ``filters`` names the filters in the order
    of their bits. One row for each part, ``filter_order`` and ``step``: documents ``kept``
    after the step, ``removed`` by it, ``redundant`` (fail its filter, but went before),
    ``unique_fails`` (fail no other filter), ``shapley`` (removed by its filter, summed over
    all orders), and ``<mark>_lost`` for the marked documents that it removes.

    The tables joined to the counts depend on the number of filters alone; six have
    12,288 and 4,320 rows.
    """
    spark = counts.sparkSession
    marks = [name for name in counts.columns if name not in ("part", "failed", "documents")]
    effects = ["kept", "removed", "redundant", "unique_fails"]
    edges = (counts.join(F.broadcast(_lattice(spark, len(filters))), "failed")
             .groupBy("part", "state", "bit", "orders").agg(
                 *(F.sum(F.col("documents") * F.col(effect)).alias(effect) for effect in effects),
                 *(F.sum(F.col(mark) * F.col("removed")).alias(f"{mark}_lost") for mark in marks)))
    shapley = F.sum(F.col("removed") * F.col("orders")).over(Window.partitionBy("part", "bit"))
    return (edges.withColumn("shapley", shapley).join(F.broadcast(_steps(spark, filters)), ["state", "bit"])
            .select("part", "filter_order", "step", *effects, *(f"{mark}_lost" for mark in marks), "shapley"))
