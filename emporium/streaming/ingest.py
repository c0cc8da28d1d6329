"""Structured Streaming ingest of order event messages into an idempotent store.

Each micro-batch is validated; accepted events are deduplicated against the
whole store (not only the batch) with an anti join, and rejected messages
against the quarantine by (topic, partition, offset). The store is
partitioned by the event date: an event id hashes the event's timestamp, so
a re-sent event always lands in the same date partition, and only the
partitions of the batch's dates are read.

There is no watermark: late, re-sent and out-of-order events are all
accepted and stored once. New rows are checkpointed before they are
appended, and the source offsets are committed by Structured Streaming only
after ``foreachBatch`` returns, so a crash replays the batch and the anti
join absorbs what was already written. One writer per store is assumed.
"""

from __future__ import annotations

import os
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (BinaryType, IntegerType, LongType, StringType, StructField,
                               StructType, TimestampType)

from emporium.session import ensure_checkpoint_dir
from emporium.sources.snapshot import path_exists
from emporium.streaming.events import validate_messages

MESSAGE_SCHEMA = StructType([
    StructField("key", BinaryType()),
    StructField("value", BinaryType()),
    StructField("topic", StringType()),
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("timestamp", TimestampType()),
    StructField("timestampType", IntegerType()),
])

STORE_COLUMNS = ["event_id", "schema_version", "event_type", "order_id", "customer_id",
                 "occurred_at", "payload", "received_at"]
QUARANTINE_COLUMNS = ["topic", "partition_id", "offset_id", "payload", "reason", "received_at"]


@dataclass(frozen=True)
class IngestPaths:
    """Where one ingest keeps its store, quarantine, batch counts and stream checkpoint."""

    store: str
    quarantine: str
    counts: str
    checkpoint: str

    @classmethod
    def under(cls, root: str) -> "IngestPaths":
        root = root.rstrip("/")
        return cls(f"{root}/events", f"{root}/quarantine", f"{root}/batch_counts",
                   f"{root}/stream_checkpoint")


def message_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read message files (Parquet with the stream source's columns) as a stream.

    ``source`` may be a folder of files or a single file.
    """
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    local = source[len("file:"):] if source.startswith("file:") else source
    if os.path.isfile(local):
        folder, name = os.path.split(local.rstrip("/"))
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(source)


def _existing(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table at ``path``, or an empty one before the first write. An unreadable table is an error."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def _process_batch(batch: DataFrame, batch_id: int, paths: IngestPaths, run_id: str) -> None:
    spark = batch.sparkSession
    ensure_checkpoint_dir(spark)
    received = F.current_timestamp()
    judged = validate_messages(batch).checkpoint(eager=True)

    accepted = judged.where(F.col("accepted"))
    distinct_events = (accepted.select(*STORE_COLUMNS[:-1])
                       .dropDuplicates(["event_id"])
                       .withColumn("occurred_date", F.to_date("occurred_at")))
    store = _existing(spark, paths.store, "event_id string, occurred_date date")
    # A short list: only these partitions of the store can hold the batch's events.
    dates = [row[0] for row in distinct_events.select("occurred_date").distinct().collect()]
    store = store.where(F.col("occurred_date").isin(dates))
    fresh = (distinct_events.join(store.select("occurred_date", "event_id"),
                                  ["occurred_date", "event_id"], "left_anti")
             .withColumn("received_at", received)
             .checkpoint(eager=True))

    rejected = judged.where(~F.col("accepted")).select(
        "topic", F.col("partition").alias("partition_id"), F.col("offset").alias("offset_id"),
        F.col("value").alias("payload"), F.substring("reason", 1, 1000).alias("reason"))
    held = _existing(spark, paths.quarantine, "topic string, partition_id int, offset_id bigint")
    new_rejects = (rejected.dropDuplicates(["topic", "partition_id", "offset_id"])
                   .join(held.select("topic", "partition_id", "offset_id"),
                         ["topic", "partition_id", "offset_id"], "left_anti")
                   .withColumn("received_at", received)
                   .checkpoint(eager=True))

    totals = judged.agg(F.count_if(F.col("accepted")).alias("accepted"),
                        F.count_if(~F.col("accepted")).alias("rejected")).first()
    inserted = fresh.count()
    fresh.select(*STORE_COLUMNS, "occurred_date").write.mode("append") \
        .partitionBy("occurred_date").parquet(paths.store)
    new_rejects.select(*QUARANTINE_COLUMNS).write.mode("append").parquet(paths.quarantine)
    spark.createDataFrame(
        [(run_id, batch_id, inserted, totals["accepted"] - inserted, totals["rejected"])],
        "run_id string, batch_id bigint, inserted bigint, duplicate bigint, rejected bigint",
    ).withColumn("written_at", received).write.mode("append").parquet(paths.counts)


def start_ingest(spark: SparkSession, source: str, paths: IngestPaths,
                 available_now: bool = True, max_files_per_trigger: int | None = None,
                 run_id: str = "") -> StreamingQuery:
    """Start the ingest stream; with ``available_now`` it stops after the current backlog."""
    writer = (message_stream(spark, source, max_files_per_trigger).writeStream
              .foreachBatch(lambda df, batch_id: _process_batch(df, batch_id, paths, run_id))
              .option("checkpointLocation", paths.checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="10 seconds")
    return writer.start()


def run_ingest(spark: SparkSession, source: str, paths: IngestPaths) -> str:
    """Ingest what is new in ``source``, wait until it is stored, and return the id of this run."""
    run_id = uuid.uuid4().hex
    query = start_ingest(spark, source, paths, available_now=True, run_id=run_id)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return run_id


def read_store(spark: SparkSession, paths: IngestPaths) -> DataFrame:
    return _existing(spark, paths.store, ", ".join(
        ["event_id string", "schema_version int", "event_type string", "order_id string",
         "customer_id string", "occurred_at timestamp_ntz", "payload string",
         "received_at timestamp"])).select(*STORE_COLUMNS)


def read_quarantine(spark: SparkSession, paths: IngestPaths) -> DataFrame:
    return _existing(spark, paths.quarantine, "topic string, partition_id int, offset_id bigint, "
                     "payload binary, reason string, received_at timestamp").select(*QUARANTINE_COLUMNS)


def ingest_counts(spark: SparkSession, paths: IngestPaths, run_id: str | None = None) -> DataFrame:
    """Inserted, duplicate and rejected messages of one run, or of all runs without ``run_id``.

    A run that finds nothing new counts 0, 0 and 0.
    A retried batch writes its counts again; the latest row per batch wins.
    """
    counts = _existing(spark, paths.counts, "run_id string, batch_id bigint, inserted bigint, duplicate bigint, "
                       "rejected bigint, written_at timestamp")
    if run_id is not None:
        counts = counts.where(F.col("run_id") == run_id)
    latest = counts.groupBy("batch_id").agg(
        F.max_by(F.struct("inserted", "duplicate", "rejected"), "written_at").alias("c"))
    return latest.agg(F.coalesce(F.sum("c.inserted"), F.lit(0)).cast("long").alias("inserted"),
                      F.coalesce(F.sum("c.duplicate"), F.lit(0)).cast("long").alias("duplicate"),
                      F.coalesce(F.sum("c.rejected"), F.lit(0)).cast("long").alias("rejected"))


def event_counts(store: DataFrame) -> DataFrame:
    """Stored events and distinct orders per event type (a batch view of the store)."""
    return store.groupBy("event_type").agg(F.count(F.lit(1)).alias("event_count"),
                                           F.count_distinct("order_id").alias("orders"))
