"""Small JSON records in shared storage, each written once and visible only when complete."""

from __future__ import annotations

import json
import uuid

from pyspark.sql import SparkSession

from emporium.sources.snapshot import move


def _path(spark: SparkSession, path: str):
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), found


def write_record(spark: SparkSession, path: str, value: object) -> None:
    """Write ``value`` aside and rename it into place; an existing record is never replaced."""
    staging = f"{path}.staging-{uuid.uuid4().hex[:8]}"
    store, target = _path(spark, staging)
    stream = store.create(target, False)
    stream.write(bytearray(json.dumps(value).encode()))
    stream.close()
    move(spark, staging, path)


def read_record(spark: SparkSession, path: str) -> object | None:
    """The record at ``path``, or None if there is none."""
    store, target = _path(spark, path)
    if not store.exists(target):
        return None
    stream = store.open(target)
    try:
        return json.loads(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def record_names(spark: SparkSession, folder: str) -> list[str]:
    """The names of the complete records in a folder, in ascending order."""
    store, target = _path(spark, folder)
    if not store.exists(target):
        return []
    names = [status.getPath().getName() for status in store.listStatus(target)]
    return sorted(name for name in names if ".staging-" not in name and not name.startswith("."))
