"""Order events: stable ids, validation rules, publish and the idempotent stream ingest."""

from __future__ import annotations

import json
import uuid
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from emporium.streaming import ingest

MESSAGE_SCHEMA = "key binary, value binary, topic string, partition int, offset bigint"


def python_id(event: dict) -> str:
    payload = {k: v for k, v in event.items() if k != "event_id"}
    return str(uuid.uuid5(uuid.NAMESPACE_URL, json.dumps(payload, sort_keys=True,
                                                         separators=(",", ":"))))


def make_event(order_id="o1", customer_id="c1", event_type="order_created",
               timestamp="2020-01-01T00:00:00"):
    event = {"schema_version": 1, "order_id": order_id, "customer_id": customer_id,
             "event_type": event_type, "timestamp": timestamp, "timestamp_basis": "source_local"}
    event["event_id"] = python_id(event)
    return event


def _messages(spark, rows):
    return spark.createDataFrame(
        [(k if k is None else k.encode(), v if v is None else v.encode(), "order_events", 0, i)
         for i, (k, v) in enumerate(rows)], MESSAGE_SCHEMA)


def _counts(spark, paths, run_id=None):
    return tuple(ingest.ingest_counts(spark, paths, run_id).first())


def test_stream_ingest_first_run_resume_and_replay(spark, workdir):
    # Made-up events sent twice plus one deliberately broken message.
    events = [make_event(event_type=t) for t in ["order_created", "order_approved", "order_shipped"]]
    rows = [("o1", json.dumps(e, sort_keys=True)) for e in events] * 2 + [("o1", "{broken")]
    source = f"{workdir}/messages"
    _messages(spark, rows).withColumn("timestamp", F.current_timestamp()) \
        .withColumn("timestampType", F.lit(0)).write.parquet(source)
    paths = ingest.IngestPaths.under(f"{workdir}/store")
    assert _counts(spark, paths, ingest.run_ingest(spark, source, paths)) == (3, 3, 1)
    assert _counts(spark, paths, ingest.run_ingest(spark, source, paths)) == (0, 0, 0)
    assert _counts(spark, paths) == (3, 3, 1)
    replay = ingest.IngestPaths(paths.store, paths.quarantine, f"{workdir}/replay_counts",
                                f"{workdir}/replay_checkpoint")
    ingest.run_ingest(spark, source, replay)
    assert _counts(spark, replay) == (0, 6, 1)
    assert ingest.read_store(spark, paths).count() == 3
    assert ingest.read_quarantine(spark, paths).count() == 1
    store = ingest.read_store(spark, paths).collect()
    assert {r.event_id for r in store} == {e["event_id"] for e in events}
    assert ingest.event_counts(ingest.read_store(spark, paths)).count() == 3
