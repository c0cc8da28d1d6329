"""The whole batch refresh: resumable runs, each published as one snapshot.

A run goes through its stages in order. Every finished stage leaves a record of the
tables that it wrote, so an attempt that fails is continued by the next one under the same
run id. Publishing writes a single record that lists all tables of the run. Readers take
the latest such record and find every table through it. They see one run or another, never
a mix, and a run that fails changes nothing for them.

Under ``root`` lie ``runs/<run id>/`` (settings, source manifest, attempts, stages and
tables) and ``snapshots/`` (a record for each published run).
"""

from __future__ import annotations

import hashlib
import re
import time
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.plans import cleaning, features, quality_rules, reconcile, reports, warehouse
from emporium.plans.refresh import (WRITE_THREADS, fingerprint_sources, gate, load_tables, raw_ingest, write_all,
                                    write_features)
from emporium.schemas import RAW_TABLES
from emporium.sources.records import read_record, record_names, write_record
from emporium.sources.snapshot import write_verified_parquet

RUN_ID = re.compile(r"[A-Za-z0-9][A-Za-z0-9_.-]{0,99}")


class RunSettingsError(ValueError):
    """Raised when a run id is malformed, or continued with other settings."""


@dataclass
class Run:
    """One attempt of a run: where it writes, and the tables of its finished stages by layer."""

    spark: SparkSession
    data_dir: str
    folder: str
    attempt: int
    filters: dict
    layers: dict[str, dict[str, DataFrame]] = field(default_factory=dict)


Written = dict[str, dict[str, str]]


def _ingest(run: Run, folder: str) -> Written:
    manifest = run.spark.read.parquet(f"{run.folder}/source_manifest")
    names = [row["table"] for row in raw_ingest(run.spark, run.data_dir, folder, manifest).collect()]
    labels = [label for label, name in RAW_TABLES.items() if name in names]
    return {"raw": {label: f"{folder}/raw/{label}" for label in labels}}


def _validate_raw(run: Run, folder: str) -> Written:
    gate(run.spark, quality_rules.raw_gate_findings(run.layers["raw"]), folder)
    return {}


def _clean(run: Run, folder: str) -> Written:
    tables = cleaning.clean_tables(run.layers["raw"])
    write_all(tables, lambda label: f"{folder}/{label}")
    return {"cleaned": {label: f"{folder}/{label}" for label in tables}}


def _validate_clean(run: Run, folder: str) -> Written:
    gate(run.spark, quality_rules.clean_gate_findings(run.layers["cleaned"]), folder)
    return {}


def _transform(run: Run, folder: str) -> Written:
    written = write_features(run.layers["cleaned"], folder)
    return {"features": {name.removesuffix("_features") + "s": f"{folder}/{name}" for name in written}}


def _validate_transformed(run: Run, folder: str) -> Written:
    built = {f"{name.removesuffix('s')}_features": table for name, table in run.layers["features"].items()}
    reconcile.require_passed(write_verified_parquet(reconcile.feature_checks(run.layers["cleaned"], built), folder))
    return {}


def _load_database(run: Run, folder: str) -> Written:
    """Load the cleaned tables and the star schema into a new database, which only a publication makes current."""
    spark, cleaned = run.spark, run.layers["cleaned"]
    database = f"refresh_{hashlib.sha256(run.folder.encode()).hexdigest()[:16]}_{run.attempt}"
    # The load compares these metrics with those of the loaded tables, and the facts are made of them.
    metrics = write_verified_parquet(features.build_order_metrics(cleaned), f"{folder}-metrics")
    loaded = load_tables(spark, cleaned, database, run.layers["features"]["orders"], run.layers["raw"], metrics)

    def save(tables: Mapping[str, DataFrame]) -> list[DataFrame]:
        with ThreadPoolExecutor(max_workers=WRITE_THREADS) as pool:
            list(pool.map(lambda name: tables[name].write.saveAsTable(f"{database}.{name}"), tables))
        return [spark.table(f"{database}.{name}") for name in tables]

    # Facts read the written dimensions and do not build them again.
    customers, geography, products, dates = save({
        "dim_customer": warehouse.dim_customer(loaded["customers"]),
        "dim_geography": warehouse.dim_geography(loaded["geolocation"], loaded["customers"], loaded["sellers"]),
        "dim_product": warehouse.dim_product(loaded["products"], loaded["translation"]),
        "dim_date": warehouse.dim_date(loaded["orders"])})
    sellers, orders = save({
        "dim_seller": warehouse.dim_seller(loaded["sellers"], geography),
        "fact_orders": warehouse.fact_orders(metrics, loaded["orders"], loaded["customers"], customers, geography)})
    items, = save({"fact_order_items": warehouse.fact_order_items(loaded["order_items"], orders, products, sellers)})
    star = {"dim_customer": customers, "dim_geography": geography, "dim_product": products, "dim_seller": sellers,
            "dim_date": dates, "fact_orders": orders, "fact_order_items": items}
    reconcile.require_passed(write_verified_parquet(warehouse.warehouse_checks(star, loaded), folder))
    return {"database": {label: f"{database}.{label}" for label in loaded},
            "warehouse": {name: f"{database}.{name}" for name in star}}


def _analytics(run: Run, folder: str) -> Written:
    cleaned = run.layers["cleaned"]
    built = reports.build_reports(run.layers["features"]["orders"], cleaned["order_items"], cleaned["products"],
                                  cleaned["translation"], cleaned["sellers"], **run.filters)
    names = {name: name.removesuffix("_performance") if name.startswith("geography") else name for name in built}
    write_all({names[name]: report for name, report in built.items()}, lambda name: f"{folder}/{name}")
    return {"reports": {name: f"{folder}/{name}" for name in names.values()}}


STAGES: dict[str, Callable[[Run, str], Written]] = {
    "ingest": _ingest, "validate_raw": _validate_raw, "clean": _clean, "validate_clean": _validate_clean,
    "transform": _transform, "validate_transformed": _validate_transformed, "load_database": _load_database,
    "analytics": _analytics,
}
PUBLISHED_LAYERS = ["cleaned", "database", "features", "warehouse", "reports"]


def _open(spark: SparkSession, location: str) -> DataFrame:
    """A table by its folder or, without a slash, by its name in the catalog."""
    return spark.read.parquet(location) if "/" in location else spark.table(location)


def _publish(run: Run, root: str, run_id: str, stages: Mapping[str, dict]) -> None:
    """List all tables of the run in one record, which makes them current together."""
    tables = [{"layer": layer, "table": table, "location": location, "attempt": stage["attempt"]}
              for stage in stages.values() for layer, found in stage["written"].items() if layer in PUBLISHED_LAYERS
              for table, location in found.items()]
    counts = None
    for i, entry in enumerate(tables):
        count = _open(run.spark, entry["location"]).agg(F.count(F.lit(1)).alias("rows")).withColumn("i", F.lit(i))
        counts = count if counts is None else counts.unionByName(count)
    for row in counts.collect():
        tables[row.i]["row_count"] = row["rows"]
    last = max((int(name.split("-")[0]) for name in record_names(run.spark, f"{root}/snapshots")), default=0)
    write_record(run.spark, f"{root}/snapshots/{last + 1:08d}-{run_id}", {"run_id": run_id, "tables": tables})


def gated_refresh(spark: SparkSession, data_dir: str, root: str, run_id: str, stop_before: str | None = None,
                  statuses: list[str] | None = None, start: str | None = None, end: str | None = None) -> DataFrame:
    """Take the raw tables in ``data_dir`` through all stages and publish them as the current snapshot.

    A run that failed, or was stopped with ``stop_before`` a stage or ``publish``, continues
    under its ``run_id`` and keeps what its finished stages wrote. Sources or report
    filters (``statuses``, ``start``, ``end``) that differ from the run's first attempt are
    refused. A published run is left as it is.

    Returns a row for each finished stage: ``stage``, ``attempt`` that finished it,
    ``tables`` written and ``seconds``.
    """
    if not RUN_ID.fullmatch(run_id):
        raise RunSettingsError(f"not a run id: {run_id!r}")
    if stop_before not in (None, "publish", *STAGES):
        raise RunSettingsError(f"no such stage: {stop_before}")
    folder = f"{root}/runs/{run_id}"
    filters = {"statuses": statuses, "start": start, "end": end}
    known = read_record(spark, f"{folder}/settings")
    if known is None:
        write_record(spark, f"{folder}/settings", filters)
    elif known != filters:
        raise RunSettingsError(f"run {run_id} was started with other settings: {known}")
    fingerprint_sources(spark, data_dir, folder)
    published = any(name.split("-", 1)[1] == run_id for name in record_names(spark, f"{root}/snapshots"))
    run = Run(spark, data_dir, folder, len(record_names(spark, f"{folder}/attempts")) + 1, filters)
    if not published:
        write_record(spark, f"{folder}/attempts/{run.attempt}", {"started": time.time()})
    stages: dict[str, dict] = {}
    for name, step in STAGES.items():
        if name == stop_before:
            break
        record = read_record(spark, f"{folder}/stages/{name}")
        if record is None:
            started = time.perf_counter()
            written = step(run, f"{folder}/{name}-{run.attempt}")
            record = {"attempt": run.attempt, "written": written, "seconds": round(time.perf_counter() - started, 3)}
            write_record(spark, f"{folder}/stages/{name}", record)
        stages[name] = record
        for layer, tables in record["written"].items():
            run.layers[layer] = {table: _open(spark, location) for table, location in tables.items()}
    if stop_before is None and not published:
        _publish(run, root, run_id, stages)
    return spark.createDataFrame(
        [(name, record["attempt"], sum(map(len, record["written"].values())), record["seconds"])
         for name, record in stages.items()], "stage string, attempt int, tables int, seconds double")


def _current(spark: SparkSession, root: str) -> dict:
    names = record_names(spark, f"{root}/snapshots")
    return read_record(spark, f"{root}/snapshots/{names[-1]}") if names else {"run_id": None, "tables": []}


def current_tables(spark: SparkSession, root: str) -> DataFrame:
    """The tables of the current snapshot: ``layer``, ``table``, ``run_id``, ``attempt`` that wrote it, ``row_count``."""
    current = _current(spark, root)
    return spark.createDataFrame(
        [(entry["layer"], entry["table"], current["run_id"], entry["attempt"], entry["row_count"])
         for entry in current["tables"]], "layer string, table string, run_id string, attempt int, row_count long")


def open_snapshot(spark: SparkSession, root: str) -> dict[tuple[str, str], DataFrame]:
    """All tables of the current snapshot by layer and name; they stay those of one run while a new one is published."""
    return {(entry["layer"], entry["table"]): _open(spark, entry["location"])
            for entry in _current(spark, root)["tables"]}
