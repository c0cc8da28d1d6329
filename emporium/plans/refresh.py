"""The jobs of the batch refresh: write aside, audit, then make visible.

Every job writes a new immutable version, audits it (quality gates, reconciliations,
read-back comparisons) and only then moves it to its place. ``gated_refresh`` runs them in
order and publishes all their tables together.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.operators.diff import frame_diff
from emporium.operators.quality import require_quality
from emporium.plans import cleaning, features, quality_rules, reconcile, reports, sql_reports, warehouse
from emporium.schemas import RAW_REQUIRED, RAW_TABLES
from emporium.session import new_work_dir
from emporium.sources.fingerprint import file_manifest, require_unchanged
from emporium.sources.snapshot import (checksum_aggregates, export_csv, move, path_exists,
                                       remove_own, write_verified_parquet)
from emporium.sources.tables import MissingInputError, read_table, table_path


WRITE_THREADS = 4


def write_all(frames: Mapping[str, DataFrame], path_of: Callable[[str], str],
              compare: bool = False) -> dict[str, DataFrame]:
    """Verified writes of several independent tables, submitted as concurrent Spark jobs.

    Small tables leave most executor slots idle when written one after
    another; the scheduler interleaves their tasks instead.
    """
    with ThreadPoolExecutor(max_workers=WRITE_THREADS) as pool:
        futures = {name: pool.submit(write_verified_parquet, frame, path_of(name), compare=compare)
                   for name, frame in frames.items()}
        return {name: future.result() for name, future in futures.items()}


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


# -- ingest ----------------------------------------------------------------------

def source_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Byte size and SHA-256 of every file that holds one of the nine raw tables."""
    return file_manifest(spark, data_dir, [table_path(data_dir, name) for name in RAW_TABLES.values()])


def fingerprint_sources(spark: SparkSession, data_dir: str, run_dir: str) -> DataFrame:
    """Write the manifest of this attempt and fail if sources changed within or between attempts."""
    manifest_path = f"{run_dir}/source_manifest"
    before = source_manifest(spark, data_dir)
    if path_exists(spark, manifest_path):
        require_unchanged(spark.read.parquet(manifest_path), before)
        return spark.read.parquet(manifest_path)
    return write_verified_parquet(before, manifest_path)


def raw_ingest(spark: SparkSession, data_dir: str, run_dir: str, manifest: DataFrame | None = None) -> DataFrame:
    """Read the nine raw tables by name, fingerprint them and write a verified raw snapshot.

    A caller that has already fingerprinted the sources passes that ``manifest``.

    A missing table, a missing required column or an empty table fails the
    whole job with one error naming all of them, before anything is written.
    """
    problems, tables = [], {}
    for label, name in RAW_TABLES.items():
        if not path_exists(spark, table_path(data_dir, name)):
            problems.append(f"{name}: table missing")
            continue
        df = read_table(spark, data_dir, name)
        absent = [c for c in RAW_REQUIRED[label] if c not in df.columns]
        if absent:
            problems.append(f"{name}: missing columns {absent}")
        tables[label] = df
    if tables:
        empties = _union([df.limit(1).agg(F.count(F.lit(1)).alias("n"))
                          .select(F.lit(label).alias("label"), "n") for label, df in tables.items()])
        problems += [f"{RAW_TABLES[r['label']]}: empty table"
                     for r in empties.where(F.col("n") == 0).collect()]
    if problems:
        raise MissingInputError("; ".join(problems))
    manifest = manifest or fingerprint_sources(spark, data_dir, run_dir)
    written = write_all(tables, lambda label: f"{run_dir}/raw/{label}", compare=True)
    require_unchanged(manifest, source_manifest(spark, data_dir))
    return _union([df.agg(F.count(F.lit(1)).alias("row_count"))
                   .select(F.lit(RAW_TABLES[label]).alias("table"), "row_count",
                           F.lit(len(df.columns)).alias("column_count"))
                   for label, df in written.items()])


def read_layer(spark: SparkSession, folder: str, labels=None) -> dict[str, DataFrame]:
    labels = list(labels) if labels is not None else list(RAW_TABLES)
    return {label: spark.read.parquet(f"{folder}/{label}") for label in labels}


# -- gates and cleaning -------------------------------------------------------------

def gate(spark: SparkSession, findings: DataFrame, path: str) -> DataFrame:
    """Write the findings, then fail on any error; warnings pass."""
    written = write_verified_parquet(findings, path)
    require_quality(written)
    return written


def cleaning_run(spark: SparkSession, raw: Mapping[str, DataFrame], run_dir: str) -> DataFrame:
    """Apply the nine cleaners and write the cleaned layer; rows in and out per table."""
    cleaned = cleaning.clean_tables(raw)
    staging = f"{run_dir}/cleaned.staging-{uuid.uuid4().hex[:8]}"
    write_all(cleaned, lambda label: f"{staging}/{label}")
    move(spark, staging, f"{run_dir}/cleaned")
    return reconcile.row_counts(raw, read_layer(spark, f"{run_dir}/cleaned", list(cleaned)))


# -- features -----------------------------------------------------------------------

FEATURE_TABLES = ["order_features", "customer_features", "product_features"]


def write_features(cleaned: Mapping[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Write the order features, then the two tables that are built from the written ones."""
    orders = write_verified_parquet(features.build_order_features(cleaned, check=True), f"{folder}/order_features")
    return {"order_features": orders, **write_all({
        "customer_features": features.build_customer_features(cleaned["customers"], orders),
        "product_features": features.build_product_features(cleaned["products"], cleaned["order_items"],
                                                            cleaned["translation"], orders),
    }, lambda name: f"{folder}/{name}")}


def feature_build(spark: SparkSession, cleaned: Mapping[str, DataFrame], run_dir: str) -> DataFrame:
    """Build and reconcile the feature tables; publish them only when all 20 checks pass.

    The tables are written to a staging folder and the checks run on the
    read-back copies, so the audited bytes are exactly the published ones.
    """
    staging = f"{run_dir}/features.staging-{uuid.uuid4().hex[:8]}"
    written = write_features(cleaned, staging)
    checks = reconcile.feature_checks(cleaned, written)
    checks = write_verified_parquet(checks, f"{staging}/reconciliation")
    try:
        reconcile.require_passed(checks)
    except reconcile.ReconciliationError:
        remove_own(spark, staging)
        raise
    move(spark, staging, f"{run_dir}/features")
    return spark.read.parquet(f"{run_dir}/features/reconciliation")


# -- database load -------------------------------------------------------------------

LOAD_ORDER = ["customers", "products", "sellers", "geolocation", "translation", "orders",
              "order_items", "order_payments", "order_reviews"]


class LoadRefusedError(ValueError):
    """Raised when a load would overwrite populated tables without ``replace``."""


def checksums(tables: Mapping[str, DataFrame]) -> dict[str, dict]:
    """Row count and order-independent row-hash sums of every table, in one job."""
    rows = _union([table.agg(*checksum_aggregates(table)).withColumn("table", F.lit(name))
                   for name, table in tables.items()]).collect()
    return {row["table"]: {k: v for k, v in row.asDict().items() if k != "table"} for row in rows}


def load_tables(spark: SparkSession, cleaned: Mapping[str, DataFrame], database: str,
                order_features: DataFrame | None = None, raw: Mapping[str, DataFrame] | None = None,
                order_metrics: DataFrame | None = None) -> dict[str, DataFrame]:
    """Load the nine cleaned tables into the new catalog database ``database`` and verify them.

    The load constraints must hold first, that of whole cents for the ``raw`` amounts.
    ``order_features`` and ``order_metrics`` of the same cleaned tables, if written already,
    save building them again.
    """
    violations = quality_rules.constraint_violations(cleaned, raw).collect()
    if violations:
        raise LoadRefusedError("load constraints violated: " + "; ".join(
            f"{r['table']}.{r['column']} {r['kind']} ({r['count']})" for r in violations))
    spark.sql(f"CREATE DATABASE {database}")

    def load(label: str) -> None:
        cleaned[label].write.mode("errorifexists").saveAsTable(f"{database}.{label}")

    with ThreadPoolExecutor(max_workers=WRITE_THREADS) as pool:
        list(pool.map(load, LOAD_ORDER))
    loaded = {label: spark.table(f"{database}.{label}") for label in LOAD_ORDER}
    verify_load(spark, cleaned, loaded, order_features, order_metrics)
    return loaded


def database_load(spark: SparkSession, cleaned: Mapping[str, DataFrame], database: str,
                  replace: bool = False, raw: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """Load the nine cleaned tables under their names in ``database``, once they are verified.

    Every load goes to a database of its own, ``<database>_load_<id>``. When all fifteen
    checks have passed, the names in ``database``, which are views, are pointed to it one
    by one. Each name leads to a whole table at any time, and a failed load changes none.
    Populated names are refused unless ``replace``; replaced tables are not dropped.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    populated = [label for label in LOAD_ORDER if spark.catalog.tableExists(f"{database}.{label}")
                 and not spark.table(f"{database}.{label}").isEmpty()]
    if populated and not replace:
        raise LoadRefusedError(f"targets already populated: {populated}")
    version = f"{database}_load_{uuid.uuid4().hex[:8]}"
    loaded = load_tables(spark, cleaned, version, raw=raw)
    for label in LOAD_ORDER:
        spark.sql(f"CREATE OR REPLACE VIEW {database}.{label} AS SELECT * FROM {version}.{label}")
    return _union([loaded[label].agg(F.count(F.lit(1)).alias("rows"))
                   .select(F.lit(label).alias("table"), "rows") for label in LOAD_ORDER])


def verify_load(spark: SparkSession, cleaned: Mapping[str, DataFrame], loaded: Mapping[str, DataFrame],
                order_features: DataFrame | None = None, order_metrics: DataFrame | None = None
                ) -> list[tuple[str, bool]]:
    """Fifteen checks: nine tables, the order-metrics view and five SQL report twins.

    Tables are compared by checksum; the view and the reports value by value. All reports
    read the same order features, which are written first unless they are given.
    """
    expected, found = checksums(cleaned), checksums(loaded)
    results = [(label, found[label] == expected[label]) for label in LOAD_ORDER]
    sql_metrics = sql_reports.run(spark, "order_metrics", orders=loaded["orders"],
                                  customers=loaded["customers"], order_items=loaded["order_items"],
                                  order_payments=loaded["order_payments"],
                                  order_reviews=loaded["order_reviews"])
    if order_metrics is None:
        order_metrics = features.build_order_metrics(cleaned)
    compared = {"order_metrics": (sql_metrics, order_metrics, ["order_id"])}
    if order_features is None:
        order_features = write_verified_parquet(features.build_order_features(loaded, check=False),
                                                new_work_dir(spark, "load-check"))
    enriched = write_verified_parquet(
        reports.enriched_items(order_features, loaded["order_items"], loaded["products"], loaded["translation"]),
        new_work_dir(spark, "load-check"))
    twins = sql_reports.report_twins(order_features, enriched, loaded["sellers"])
    compared |= {
        "overview": (twins["overview"], reports.overview(order_features), []),
        "monthly_sales": (twins["monthly_sales"], reports.monthly_sales(order_features), ["month"]),
        "category_sales": (twins["category_sales"], reports.category_sales(enriched), ["category"]),
        "seller_performance": (twins["seller_performance"],
                               reports.seller_performance(enriched, loaded["sellers"]), ["seller_id"]),
        "customer_cohorts": (twins["customer_cohorts"], reports.customer_cohorts(order_features),
                             ["cohort_month", "month_offset"]),
    }

    def same(name: str) -> tuple[str, bool]:
        twin, frame, keys = compared[name]
        if not keys:
            twin, frame, keys = twin.withColumn("_k", F.lit(1)), frame.withColumn("_k", F.lit(1)), ["_k"]
        # Counting looks at all partitions at once; isEmpty() would start with one and then take a few more.
        return name, frame_diff(twin.select(*frame.columns), frame, keys).count() == 0

    with ThreadPoolExecutor(max_workers=WRITE_THREADS) as pool:
        results += pool.map(same, compared)
    failed = [name for name, passed in results if not passed]
    if failed:
        raise LoadRefusedError(f"load verification failed: {failed}")
    return results


# -- warehouse -----------------------------------------------------------------------

STAR_TABLES = ["dim_customer", "dim_geography", "dim_product", "dim_seller", "dim_date",
               "fact_orders", "fact_order_items"]


def warehouse_refresh(spark: SparkSession, cleaned: Mapping[str, DataFrame], star_root: str,
                      version: str) -> DataFrame:
    """Rebuild the star schema as a new version and publish it if nine exact checks pass."""
    version_dir = f"{star_root}/{version}"
    staging = f"{version_dir}.staging-{uuid.uuid4().hex[:8]}"
    star = warehouse.build_star(cleaned, features.build_order_metrics(cleaned))
    written = write_all({name: star[name] for name in STAR_TABLES}, lambda name: f"{staging}/{name}")
    checks = write_verified_parquet(warehouse.warehouse_checks(written, cleaned),
                                    f"{staging}/_checks")
    try:
        reconcile.require_passed(checks)
    except reconcile.ReconciliationError:
        remove_own(spark, staging)
        raise
    move(spark, staging, version_dir)
    return spark.read.parquet(f"{version_dir}/_checks")


# -- reports -------------------------------------------------------------------------

def report_bundle(spark: SparkSession, order_features: DataFrame, tables: Mapping[str, DataFrame],
                  out_dir: str, statuses=None, start=None, end=None) -> DataFrame:
    """Select orders once and write the ten reports as CSV; one row per report with its rows."""
    built = reports.build_reports(order_features, tables["order_items"], tables["products"],
                                  tables["translation"], tables["sellers"], statuses, start, end)
    with ThreadPoolExecutor(max_workers=WRITE_THREADS) as pool:
        for future in [pool.submit(export_csv, frame, f"{out_dir}/{name}") for name, frame in built.items()]:
            future.result()
    return _union([spark.read.option("header", True).csv(f"{out_dir}/{name}")
                   .agg(F.count(F.lit(1)).alias("rows"))
                   .select(F.lit(name).alias("report"), "rows",
                           F.lit(f"{out_dir}/{name}").alias("path"))
                   for name in built])
