"""Runs of equal values, address history, order tracking and the reconciliation of events."""

from __future__ import annotations

import json
import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from emporium.operators.runs import number_runs
from emporium.plans.address_history import customer_address_history
from emporium.streaming import tracking
from emporium.streaming.compare import differing_ranges, reconcile_events
from emporium.streaming.ingest import MESSAGE_SCHEMA
from tests.test_events import make_event


def test_runs_of_a_busy_key_continue_over_ranges(spark):
    draw = random.Random(5)
    rows = [(draw.choice(["busy"] * 8 + ["a", "z", None]), i, draw.choice(["x", "x", "x", "y", None])) for i in range(600)]
    frame = spark.createDataFrame(rows, "key string, at int, value string")
    found = {row["at"]: row["run"] for row in number_runs(frame, "key", ["at"], "value", "run").collect()}
    expected = {}
    for key in {row[0] for row in rows}:
        runs = groupby((row for row in rows if row[0] == key), key=lambda row: row[2])
        expected |= {row[1]: number for number, (_, run) in enumerate(runs, 1) for row in run}
    assert found == expected
    assert number_runs(frame.where("false"), "key", ["at"], "value", "run").count() == 0


def test_a_return_to_a_former_zip_starts_a_new_period(spark):
    orders = spark.createDataFrame([(f"o{i}", f"c{i}", f"2022-0{i}-01 00:00:00") for i in range(1, 8)],
                                   "order_id string, customer_id string, at string").select(
        "order_id", "customer_id", F.col("at").cast("timestamp_ntz").alias("order_purchase_timestamp"))
    zips = ["00001", "00001", None, "00001", "00002", "00001", None]
    customers = spark.createDataFrame(
        [(f"c{i}", "p" if i < 7 else "q", zip_code, f"city {i}", "SP") for i, zip_code in enumerate(zips, 1)],
        "customer_id string, customer_unique_id string, customer_zip_code_prefix string, customer_city string, "
        "customer_state string")
    rows = customer_address_history(orders, customers).orderBy("version").collect()
    assert [(r.customer_unique_id, r.version, r.customer_zip_code_prefix, r.customer_city, r.valid_from.month,
             r.valid_to and r.valid_to.month, r.is_current, r.order_count) for r in rows] == [
        ("p", 1, "00001", "city 4", 1, 5, False, 3), ("p", 2, "00002", "city 5", 5, 6, False, 1),
        ("p", 3, "00001", "city 6", 6, None, True, 1)]


def _send(spark, folder, events):
    rows = [(event["order_id"].encode(), json.dumps(event, sort_keys=True).encode(), "order_events", 0, i, None, 0)
            for i, event in enumerate(events)]
    spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def _state(spark, root):
    return {r.order_id: (r.status, r.created_at and r.created_at.day, r.shipped_at and r.shipped_at.day, r.event_count)
            for r in tracking.tracked_orders(spark, root).collect()}


def test_tracking_merges_late_events_once_and_survives_a_crash(spark, workdir, monkeypatch):
    # Made-up events; one more has a changed order id, which its own id does not fit.
    source, root = f"{workdir}/messages", f"{workdir}/tracked"
    shipped = make_event("o1", event_type="order_shipped", timestamp="2022-01-05T00:00:00")
    review = make_event("o2", event_type="review_submitted", timestamp="2022-01-09T00:00:00")
    _send(spark, source, [shipped, shipped, review, dict(shipped, order_id="o3")])
    tracking.track_orders(spark, source, root, buckets=3)
    assert _state(spark, root) == {"o1": ("order_shipped", None, 5, 1), "o2": (None, None, None, 1)}

    late = [make_event("o1", timestamp=f"2022-01-0{day}T00:00:00") for day in (2, 1)]
    _send(spark, source, [*late, shipped])

    def crash(*_):
        raise OSError("the record cannot be written")

    with monkeypatch.context() as broken:
        broken.setattr(tracking, "write_record", crash)
        with pytest.raises(Exception, match="record cannot be written"):
            tracking.track_orders(spark, source, root)
    assert _state(spark, root)["o1"] == ("order_shipped", None, 5, 1)
    tracking.track_orders(spark, source, root)
    assert _state(spark, root) == {"o1": ("order_shipped", 2, 5, 3), "o2": (None, None, None, 1)}

    before = _state(spark, root)
    _send(spark, source, [*late, review, shipped])
    tracking.track_orders(spark, source, root)
    assert _state(spark, root) == before


def test_reconciliation_counts_match_sets_and_skip_equal_ranges(spark):
    draw = random.Random(9)
    events = [(f"{draw.getrandbits(128):032x}", draw.choice(["order_created", "order_shipped"]), f"o{i // 3}")
              for i in range(900)]
    batch, stored = events[:880], events[:500] + events[501:800] + events[890:]
    frames = [spark.createDataFrame(side, "event_id string, event_type string, order_id string") for side in (batch, stored)]
    known = {order for _, _, order in stored}
    expected = {}
    for kind in ("order_created", "order_shipped"):
        a, b = ({event for event in side if event[1] == kind} for side in (batch, stored))
        expected[kind] = (len(a), len(b), len(a & b), len(a - b), sum(e[2] in known for e in a - b), len(b - a))
    assert {row[0]: tuple(row[1:]) for row in reconcile_events(*frames, digits=2).collect()} == expected
    ranged = [frame.withColumn("range", F.left("event_id", F.lit(2))) for frame in frames]
    differing = {row["range"] for row in differing_ranges(*ranged, 2).collect()}
    assert differing == {event[0][:2] for event in set(batch) ^ set(stored)}
