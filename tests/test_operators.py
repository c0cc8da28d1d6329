"""Generic operators against brute-force statements of the same results."""

from __future__ import annotations

import random
import statistics

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from emporium.operators.diff import frame_diff
from emporium.operators.keys import dense_keys
from emporium.operators.profile import histogram, null_crosstab, table_profile
from emporium.operators.stats import group_median, group_medians, group_mode, group_quantiles, range_edges


def test_dense_keys_equal_a_global_row_number(spark):
    rng = random.Random(3)
    keys = sorted({f"k{rng.randint(0, 10_000):05d}" for _ in range(3000)} | {"", "Z", "a", "é"})
    df = spark.createDataFrame([(k,) for k in rng.sample(keys, len(keys))], "k string")
    got = {r.k: r.key for r in dense_keys(df.repartition(7), ["k"], "key").collect()}
    expected = {r.k: r.n for r in df.select(
        "k", F.row_number().over(Window.orderBy("k")).alias("n")).collect()}
    assert got == expected
    again = {r.k: r.key for r in dense_keys(df.repartition(3), ["k"], "key").collect()}
    assert again == got


def test_group_median_and_mode_match_python(spark):
    rng = random.Random(5)
    rows = [(g, float(rng.randint(0, 20)), rng.choice(["b", "a", "c", None]))
            for g in range(6) for _ in range(rng.randint(1, 40))]
    rows += [(9, None, None)]
    df = spark.createDataFrame(rows, "g int, v double, s string")
    medians = {r.g: r.m for r in group_median(df, ["g"], "v", "m").collect()}
    split = {r.g: r.m for r in group_median(df, ["g"], "v", "m", ranges=4).collect()}
    assert split == medians
    modes = {r.g: r.s for r in group_mode(df, ["g"], "s", "s").collect()}
    for g in range(6):
        values = [v for gg, v, _ in rows if gg == g and v is not None]
        assert medians[g] == pytest.approx(statistics.median(values))
        labels = [s for gg, _, s in rows if gg == g and s is not None]
        if labels:
            best = max(labels.count(x) for x in set(labels))
            assert modes[g] == min(x for x in set(labels) if labels.count(x) == best)
    assert 9 not in medians and 9 not in modes


def test_group_medians_are_the_same_for_whole_and_cut_groups(spark):
    rng = random.Random(8)
    rows = [(g, rng.choice([rng.gauss(0, 9), 1.5, None]), float(rng.randint(0, 9))) for g, n in enumerate([1, 2, 7, 60, 301])
            for _ in range(n)] + [(5, None, 2.0), (None, 1.0, 1.0)]
    df = spark.createDataFrame(rows, "g int, v double, w double")
    expected = {g: tuple(statistics.median(found) if (found := [r[i] for r in rows if r[0] == g and r[i] is not None])
                         else None for i in (1, 2)) for g in range(6)}
    for whole in (1_000, 50, 0):
        assert {r.g: (r.v, r.w) for r in group_medians(df, ["g"], ["v", "w"], whole).collect()} == expected


def test_group_mode_counts_a_row_by_its_weight(spark):
    df = spark.createDataFrame([(1, "a", 2), (1, "b", 3), (1, "a", 2), (2, "c", 1), (2, "b", 1)], "g int, s string, n int")
    assert {r.g: r.s for r in group_mode(df, ["g"], "s", "s", "n").collect()} == {1: "a", 2: "b"}


def test_range_edges_do_not_depend_on_how_rows_are_dealt(spark):
    values = spark.range(120_000).select((F.col("id") % 4).alias("g"), F.sqrt("id").alias("v"))
    few, many = ({r.g: r._edges for r in range_edges(values.repartition(n), ["g"], "v", 64).collect()} for n in (2, 7))
    assert few == many and len(few) == 4
    for g, edges in few.items():
        parts = np.histogram(np.sqrt(np.arange(g, 120_000, 4)), [0, *edges, 400])[0]
        assert 60 <= len(parts) <= 65 and parts.max() < 4 * 30_000 / 64


def test_group_quantiles_match_numpy(spark):
    rng = random.Random(6)
    rows = [(g, rng.choice([rng.gauss(0, 9), 1.5, -2.0])) for g, n in enumerate([1, 2, 3, 400, 1501]) for _ in range(n)]
    wanted = [0.0, 0.1, 0.25, 0.5, 0.75, 1.0]
    frame = spark.createDataFrame([*rows, (7, None)], "g int, v double")
    for few_groups in (False, True):
        found = {r.g: r.q for r in group_quantiles(frame, ["g"], "v", wanted, "q", few_groups=few_groups).collect()}
        assert sorted(found) == [0, 1, 2, 3, 4]
        for g, quantiles in found.items():
            assert quantiles == pytest.approx(np.quantile([v for h, v in rows if h == g], wanted).tolist())


def test_frame_diff_reports_values_nulls_and_missing_keys(spark):
    expected = spark.createDataFrame([("a", 1.0, "x"), ("b", None, "y"), ("c", 3.0, "z")],
                                     "id string, v double, s string")
    actual = spark.createDataFrame([("a", 1.0 + 1e-13, "x"), ("b", 2.0, "y"), ("d", 3.0, "z")],
                                   "id string, v double, s string")
    found = sorted((r.id, r.column) for r in frame_diff(actual, expected, ["id"]).collect())
    assert found == [("b", "v"), ("c", "__row__"), ("d", "__row__")]
    assert frame_diff(expected, expected, ["id"]).count() == 0


def test_histogram_bins_edges_and_constant_values(spark):
    df = spark.createDataFrame([(float(v),) for v in [0, 1, 2, 3, 4, 10]] + [(None,)], "v double")
    bins = histogram(df, "v", 5).collect()
    assert [b.orders for b in bins] == [2, 2, 1, 0, 1]
    assert bins[0].lower == 0.0 and bins[-1].upper == pytest.approx(10.0)
    constant = spark.createDataFrame([(2.0,), (2.0,)], "v double")
    assert [b.orders for b in histogram(constant, "v", 3).collect()] == [2, 0, 0]
    empty = spark.createDataFrame([(None,)], "v double")
    assert histogram(empty, "v", 3).count() == 0


def test_null_crosstab_margins(spark):
    df = spark.createDataFrame([("a", None), ("a", 1), ("b", None)], "status string, d int")
    cells = {(r.order_status, r.is_null): r.orders
             for r in null_crosstab(df.withColumnRenamed("status", "order_status"),
                                    "order_status", ["d"]).collect()}
    assert cells[("a", True)] == 1 and cells[("a", None)] == 2
    assert cells[(None, True)] == 2 and cells[(None, None)] == 3


def test_table_profile(spark):
    df = spark.createDataFrame([(1, "x"), (1, "x"), (3, None)], "n int, s string")
    rows = {r.column: r for r in table_profile(df, "t").collect()}
    assert rows["n"].distinct_count == 2 and rows["n"].duplicate_rows == 1
    assert rows["n"].median == 1.0 and rows["n"].stddev == pytest.approx(statistics.stdev([1, 1, 3]))
    assert rows["s"].null_count == 1 and rows["s"].mean is None
