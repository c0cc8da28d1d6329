"""Spark session settings and the shared working folder.

The settings below are the ones every job in this package assumes: ANSI SQL
(errors instead of silent nulls), naive business times kept in UTC, adaptive
query execution with skew splitting, and Parquet predicate pushdown. They are
applied on top of whatever the cluster already sets.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "emporium",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings.

    ``master`` is only set when given, so the same call works under
    ``spark-submit`` on a cluster and in a local test.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The shared folder this application may write scratch tables into.

    It is the cluster's ``spark.checkpoint.dir``. The warehouse folder is the
    fallback, since it is shared storage on a cluster too. A machine-local
    temporary folder is never used.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_emporium_work"
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` usable and return the folder it writes to."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    root = shared_root(spark)
    spark.sparkContext.setCheckpointDir(root + "/checkpoints")
    return spark.sparkContext.getCheckpointDir()


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the shared root for one run of one job."""
    return f"{shared_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
