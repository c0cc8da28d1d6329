"""The current state of every order, kept up to date from the stream of order events.

Under one root lie the known events (``events``), the orders in buckets (``orders``) and
``versions``. A micro-batch writes its new events, and the buckets whose orders they
change, into new folders. It then writes one version record that names the folders that
count. Readers follow the latest record, so they see the orders before the batch or after it.

A batch that fails earlier leaves folders that no record names. When it is repeated, its
events are still unknown and count. When it is repeated after its record was written, they
are known and change nothing. A second writer fails, because a record is never replaced.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.sources.records import read_record, record_names, write_record
from emporium.streaming.events import validate_messages
from emporium.streaming.ingest import message_stream

#: The time column of each event type; the first four are an order's way to its buyer.
TIMES = {"order_created": "created_at", "order_approved": "approved_at", "order_shipped": "shipped_at",
         "order_delivered": "delivered_at", "review_submitted": "reviewed_at"}
ORDER_SCHEMA = ("order_id string, " + ", ".join(f"{name} timestamp_ntz" for name in TIMES.values())
                + ", event_count bigint, attempt string, bucket int")
EVENT_SCHEMA = ("event_id string, event_type string, order_id string, occurred_at timestamp_ntz, "
                "attempt string, occurred_date date")


def _latest(spark: SparkSession, root: str) -> tuple[int, dict]:
    """The number and the content of the latest version; number 0 is an empty one."""
    names = record_names(spark, f"{root}/versions")
    if not names:
        return 0, {"events": [], "orders": {}, "buckets": None}
    return int(names[-1]), read_record(spark, f"{root}/versions/{names[-1]}")


def _read(spark: SparkSession, folder: str, parts: list[str], schema: str) -> DataFrame:
    if not parts:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", folder).parquet(*(f"{folder}/{part}" for part in parts))


def _read_orders(spark: SparkSession, root: str, version: dict, buckets: list[str]) -> DataFrame:
    parts = [f"attempt={version['orders'][b]}/bucket={b}" for b in buckets if b in version["orders"]]
    return _read(spark, f"{root}/orders", parts, ORDER_SCHEMA).drop("attempt")


def _apply_batch(batch: DataFrame, root: str, buckets: int) -> None:
    spark = batch.sparkSession
    number, version = _latest(spark, root)
    buckets = version["buckets"] or buckets
    attempt = f"v{number + 1}-{uuid.uuid4().hex[:12]}"

    # An event's id is a hash of its time too, so only the dates of the batch can hold it.
    events = (validate_messages(batch).where("accepted").select("event_id", "event_type", "order_id", "occurred_at")
              .dropDuplicates(["event_id"]).withColumn("occurred_date", F.to_date("occurred_at")))
    known = _read(spark, f"{root}/events", [f"attempt={name}" for name in version["events"]], EVENT_SCHEMA)
    (events.join(known.select("occurred_date", "event_id"), ["occurred_date", "event_id"], "left_anti")
     .write.partitionBy("occurred_date").parquet(f"{root}/events/attempt={attempt}"))
    fresh = _read(spark, f"{root}/events", [f"attempt={attempt}"], EVENT_SCHEMA)

    changes = (fresh.groupBy("order_id").agg(
        *(F.max(F.when(F.col("event_type") == kind, F.col("occurred_at"))).alias(name) for kind, name in TIMES.items()),
        F.count(F.lit(1)).alias("event_count"))
        .withColumn("bucket", F.pmod(F.hash("order_id"), F.lit(buckets))))
    # At most one row for each bucket.
    touched = [str(row["bucket"]) for row in changes.select("bucket").distinct().collect()]
    if not touched:
        return
    (_read_orders(spark, root, version, touched).unionByName(changes).repartition("bucket")
     .groupBy("bucket", "order_id").agg(*(F.max(name).alias(name) for name in TIMES.values()),
                                        F.sum("event_count").alias("event_count"))
     .write.partitionBy("bucket").parquet(f"{root}/orders/attempt={attempt}"))
    write_record(spark, f"{root}/versions/{number + 1:012d}", {
        "events": [*version["events"], attempt], "orders": version["orders"] | dict.fromkeys(touched, attempt),
        "buckets": buckets})


def track_orders(spark: SparkSession, source: str, root: str, buckets: int = 16,
                 max_files_per_trigger: int | None = None) -> None:
    """Bring the orders under ``root`` up to date with all messages that ``source`` has now.

    A later call goes on where this one ended, also after a failure. ``buckets`` is set by
    the first call: a bucket is rewritten by one task whenever one of its orders changes, so
    choose as many as keep it below a gigabyte.
    """
    query = (message_stream(spark, source, max_files_per_trigger).writeStream
             .foreachBatch(lambda batch, _: _apply_batch(batch, root, buckets))
             .option("checkpointLocation", f"{root}/stream_checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()


def tracked_orders(spark: SparkSession, root: str) -> DataFrame:
    """One row per order: its furthest status, the latest time of each event type, and its distinct events."""
    _, version = _latest(spark, root)
    way = list(TIMES.items())[:4]
    status = F.coalesce(*(F.when(F.col(name).isNotNull(), kind) for kind, name in reversed(way)))
    return _read_orders(spark, root, version, list(version["orders"])).select(
        "order_id", status.alias("status"), *TIMES.values(), "event_count")
