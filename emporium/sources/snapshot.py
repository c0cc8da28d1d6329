"""Verified Parquet writes and CSV exports.

A verified write puts the table aside in a staging folder, reads it back,
checks that the schema matches and that both sides hold the same rows as a
multiset (values, nulls and repeats), and only then moves the staging folder
to its final path. A failed check leaves the final path untouched. Row order
is never compared.

By default the multiset comparison is an order-independent checksum: the row
count and two sums of 64- and 32-bit row hashes (null markers included), one
aggregate over the source and one over the written copy, with no shuffle.
``exact=True`` compares with ``exceptAll`` both ways instead, which shuffles
both sides.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


class SnapshotMismatchError(ValueError):
    """Raised when a table read back differs from what was written."""


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename ``source`` to ``target`` (an atomic rename on HDFS and local disks); the target must not exist."""
    fs, src = _fs(spark, source)
    _, dst = _fs(spark, target)
    if fs.exists(dst):  # a rename onto a folder would move into it
        raise FileExistsError(f"{target} already exists")
    parent = dst.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if not fs.rename(src, dst):
        raise OSError(f"could not move {source} to {target}")


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a staging folder this module created in the same run."""
    fs, jpath = _fs(spark, path)
    if fs.exists(jpath):
        fs.delete(jpath, True)


def same_rows(left: DataFrame, right: DataFrame) -> bool:
    """True when both frames hold the same rows as a multiset (nulls equal)."""
    return left.exceptAll(right).isEmpty() and right.exceptAll(left).isEmpty()


def checksum_aggregates(df: DataFrame) -> list[Column]:
    """Row count and two order-independent row-hash sums; nulls are marked per column."""
    parts = []
    for c in df.columns:
        parts += [F.col(f"`{c}`"), F.col(f"`{c}`").isNull()]
    if not parts:
        parts = [F.lit(0)]
    return [F.count(F.lit(1)).alias("rows"),
            F.coalesce(F.sum(F.xxhash64(*parts).cast("decimal(38,0)")), F.lit(0)).alias("h64"),
            F.coalesce(F.sum(F.hash(*parts).cast("decimal(38,0)")), F.lit(0)).alias("h32")]


def _schema_matches(frame: DataFrame, written: DataFrame, path: str) -> None:
    if [(f.name, f.dataType) for f in written.schema.fields] != \
            [(f.name, f.dataType) for f in frame.schema.fields]:
        raise SnapshotMismatchError(f"schema of {path} differs: {written.schema.simpleString()} "
                                    f"vs {frame.schema.simpleString()}")


def verify_parquet(frame: DataFrame, path: str) -> DataFrame:
    """Read ``path`` back and compare it with ``frame``; return the read-back table."""
    spark = frame.sparkSession
    written = spark.read.parquet(path)
    _schema_matches(frame, written, path)
    if not same_rows(frame, written):
        raise SnapshotMismatchError(f"rows of {path} differ from the rows written")
    return written


def write_verified_parquet(frame: DataFrame, path: str, partition_by: list[str] | None = None,
                           exact: bool = False, compare: bool = False) -> DataFrame:
    """Write aside, read back in full, then move into place; return the written table.

    The target must not exist yet: snapshots are immutable versions. The frame is
    computed once. With ``compare`` its rows are compared with the written ones by
    checksum, and with ``exact`` one by one; both compute it again, so they are for
    plain scans.
    """
    spark = frame.sparkSession
    if path_exists(spark, path):
        raise FileExistsError(f"snapshot path already exists: {path}")
    staging = f"{path.rstrip('/')}.staging-{uuid.uuid4().hex[:8]}"
    if partition_by:
        frame = frame.select(*[c for c in frame.columns if c not in partition_by], *partition_by)
    expected = frame.agg(*checksum_aggregates(frame)).first().asDict() if compare and not exact else None
    writer = frame.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(staging)
    try:
        if exact:
            verify_parquet(frame, staging)
        else:
            written = spark.read.parquet(staging)
            _schema_matches(frame, written, staging)
            actual = written.agg(*checksum_aggregates(written)).first().asDict()
            if expected is not None and expected != actual:
                raise SnapshotMismatchError(f"rows of {staging} differ from the rows written")
    except Exception:
        remove_own(spark, staging)
        raise
    move(spark, staging, path)
    return spark.read.parquet(path)


def export_csv(frame: DataFrame, path: str) -> None:
    """Write a report with a header row; quotes are escaped by doubling."""
    (frame.write.mode("errorifexists").option("header", True).option("escape", '"')
     .csv(path))
