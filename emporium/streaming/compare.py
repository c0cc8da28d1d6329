"""Find lost and unexplained events: compare the event store with the events that the batch tables imply.

Event ids are hashes, so their first digits cut both sides into even ranges. A range whose
count and checksums agree on both sides holds the same events and is only counted. The
events themselves are matched in the remaining ranges alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.session import ensure_checkpoint_dir

COUNTS = ["batch_events", "stored_events", "matched", "missing_events", "lost_events", "unexplained_events"]


def differing_ranges(batch: DataFrame, stored: DataFrame, digits: int) -> DataFrame:
    """The id prefixes (column ``range``) whose events are not the same on both sides."""

    def digests(events: DataFrame) -> DataFrame:
        return events.groupBy("range").agg(F.struct(
            F.count(F.lit(1)), F.bit_xor(F.xxhash64("event_id")),
            F.bit_xor(F.xxhash64("event_id", F.lit(digits)))).alias("digest"))

    both = digests(batch).unionByName(digests(stored)).groupBy("range").agg(
        F.count(F.lit(1)).alias("sides"), F.min("digest").alias("least"), F.max("digest").alias("most"))
    return both.where((F.col("sides") < 2) | (F.col("least") != F.col("most"))).select("range")


def reconcile_events(batch: DataFrame, stored: DataFrame, digits: int = 4) -> DataFrame:
    """Per event type: events on each side, on both, missing from the store, lost, and unexplained.

    Each side needs ``event_id``, ``event_type`` and ``order_id``, and holds an event
    once. An event is lost if the store lacks it but has another event of its order.
    There are 16 to the power of ``digits`` ranges, so their list stays small.
    """
    ensure_checkpoint_dir(batch.sparkSession)
    columns = [F.left("event_id", F.lit(digits)).alias("range"), "event_id", "event_type", "order_id"]
    # The ids of the batch side are costly hashes, and they are read three times.
    batch, stored = batch.select(*columns).checkpoint(eager=True), stored.select(*columns)
    differing = F.broadcast(differing_ranges(batch, stored, digits).checkpoint(eager=True))

    equal = (batch.join(differing, "range", "left_anti").groupBy("event_type").agg(F.count(F.lit(1)).alias("n"))
             .select("event_type", *(F.col("n").alias(name) if name in ("batch_events", "stored_events", "matched")
                                     else F.lit(0).cast("long").alias(name) for name in COUNTS)))

    def in_differing(events: DataFrame, side: str) -> DataFrame:
        return events.join(differing, "range", "left_semi").withColumn("side", F.lit(side))

    sides = (in_differing(batch, "batch").unionByName(in_differing(stored, "stored"))
             .groupBy("event_id").agg(F.first("event_type").alias("event_type"), F.first("order_id").alias("order_id"),
                                      F.bool_or(F.col("side") == "batch").alias("in_batch"),
                                      F.bool_or(F.col("side") == "stored").alias("in_store")))
    # Counted per order before the orders are looked up, so that one busy order is one row.
    orders = sides.groupBy("order_id", "event_type").agg(
        F.count_if("in_batch").alias("batch_events"), F.count_if("in_store").alias("stored_events"),
        F.count_if(F.col("in_batch") & F.col("in_store")).alias("matched"))
    known = stored.select("order_id").distinct().withColumn("known", F.lit(True))
    missing = F.col("batch_events") - F.col("matched")
    unequal = orders.join(known, "order_id", "left").select(
        "event_type", "batch_events", "stored_events", "matched", missing.alias("missing_events"),
        F.when(F.col("known"), missing).otherwise(0).alias("lost_events"),
        (F.col("stored_events") - F.col("matched")).alias("unexplained_events"))
    return equal.unionByName(unequal).groupBy("event_type").agg(*(F.sum(name).alias(name) for name in COUNTS))
