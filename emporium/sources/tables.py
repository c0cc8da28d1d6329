"""Named table sets read from Parquet or CSV folders.

A table set maps a short label (``orders``, ``order_items`` ...) to a lazy
DataFrame. Reading only builds the scan; column pruning and filter pushdown
reach the Parquet reader from whatever the downstream plan selects.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from emporium.schemas import EVENT_MESSAGES, RAW_REQUIRED, RAW_TABLES


class MissingInputError(ValueError):
    """Raised once, naming every missing table, column or empty input."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Lazily scan one Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


def read_raw_tables(spark: SparkSession, data_dir: str,
                    labels: Iterable[str] | None = None) -> dict[str, DataFrame]:
    """The raw marketplace tables, keyed by their short label."""
    labels = list(labels) if labels is not None else list(RAW_TABLES)
    return {label: read_table(spark, data_dir, RAW_TABLES[label]) for label in labels}


def read_event_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order event message log as a batch table."""
    return read_table(spark, data_dir, EVENT_MESSAGES)


def load_table_set(spark: SparkSession, directory: str, names: Mapping[str, str],
                   fmt: str = "parquet") -> dict[str, DataFrame]:
    """Load ``{label: file stem}`` from a folder, failing once for all missing files."""
    missing = [stem for stem in names.values()
               if not _exists(spark, f"{directory.rstrip('/')}/{stem}.{fmt}")]
    if missing:
        raise MissingInputError(f"missing tables in {directory}: {sorted(missing)}")
    return {label: spark.read.format(fmt).load(f"{directory.rstrip('/')}/{stem}.{fmt}")
            for label, stem in names.items()}


def require_raw_columns(tables: Mapping[str, DataFrame]) -> None:
    """Fail once, naming every absent table or required column."""
    problems = []
    for label, columns in RAW_REQUIRED.items():
        if label not in tables:
            problems.append(f"{label}: table missing")
            continue
        absent = [c for c in columns if c not in tables[label].columns]
        if absent:
            problems.append(f"{label}: missing columns {absent}")
    if problems:
        raise MissingInputError("; ".join(problems))


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))

