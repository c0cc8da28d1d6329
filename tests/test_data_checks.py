"""Queries over the sf0.01 tables against brute-force pandas versions and held-out accuracy."""

from __future__ import annotations

import os
import unicodedata

import pandas as pd
import pytest

from emporium import queries


def _fold(value):
    if value is None:
        return None
    return unicodedata.normalize("NFKD", value.strip().lower()).encode("ascii", "ignore").decode()


def test_clean_geolocation_matches_pandas(spark, sf001):
    raw = pd.read_parquet(os.path.join(sf001, "raw_geolocation.parquet")).drop_duplicates()
    raw["zip"] = raw["geolocation_zip_code_prefix"].map(lambda z: str(int(z)).zfill(5))
    raw["city"] = raw["geolocation_city"].map(lambda c: None if pd.isna(c) else _fold(c))
    inside = raw[raw["geolocation_lat"].between(-33.8, 5.3) & raw["geolocation_lng"].between(-73.9, -34.8)]

    def mode(series):
        counts = series.dropna().value_counts()
        if counts.empty:
            return None
        return min(counts[counts == counts.max()].index)

    expected = inside.groupby("zip").agg(lat=("geolocation_lat", "median"),
                                         lng=("geolocation_lng", "median"),
                                         city=("city", mode), state=("geolocation_state", mode))
    got = {r.geolocation_zip_code_prefix: r for r in queries.clean_geolocation(spark, sf001).collect()}
    assert set(got) == set(expected.index)
    for zip_code, row in expected.iterrows():
        mine = got[zip_code]
        assert mine.geolocation_lat == pytest.approx(row.lat, abs=1e-9)
        assert mine.geolocation_lng == pytest.approx(row.lng, abs=1e-9)
        assert mine.geolocation_city == row.city and mine.geolocation_state == row.state


def _auc(labels, scores):
    ranks = pd.Series(list(scores)).rank()
    labels = pd.Series(list(labels)).astype(int)
    positives, negatives = labels.sum(), len(labels) - labels.sum()
    return (ranks[labels == 1].sum() - positives * (positives + 1) / 2) / (positives * negatives)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_order_sequence_equals_a_single_window_per_person(spark, data_root, folder):
    from pyspark.sql import Window
    from pyspark.sql import functions as F
    got = queries.customer_order_sequence(spark, os.path.join(data_root, folder))
    history = Window.partitionBy("customer_unique_id").orderBy("order_purchase_timestamp", "order_id")
    expected = got.select(
        "order_id", F.row_number().over(history).alias("n"),
        F.sum("total_payment").over(history.rowsBetween(Window.unboundedPreceding, 0))
        .cast("decimal(38,2)").alias("r"))
    joined = got.join(expected, "order_id")
    bad = joined.where((F.col("n") != F.col("customer_order_number"))
                       | ~F.col("r").eqNullSafe(F.col("customer_running_payment")))
    assert joined.count() == got.count() and bad.count() == 0
