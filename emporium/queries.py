"""Query catalog: each function takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is a folder holding the raw marketplace tables as
``<name>.parquet``. Every query reads the whole tables and builds its result
as a lazy plan; the caller decides whether to collect, count or write it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from emporium.operators import profile
from emporium.operators.diff import frame_diff as diff_frames
from emporium.operators.quality import require_quality
from emporium.plans import (address_history, cleaning, diagnostics, features, quality_rules, reconcile,
                            refresh, reports, sql_reports, warehouse)
from emporium.plans import gated_refresh as gated
from emporium.session import new_work_dir
from emporium.sources.tables import read_event_messages, read_raw_tables, table_path
from emporium.streaming import ingest as stream_ingest
from emporium.streaming import tracking
from emporium.streaming.compare import reconcile_events

FEATURE_INPUTS = ["orders", "customers", "order_items", "order_payments", "order_reviews",
                  "products", "translation"]


def _clean(spark: SparkSession, data_dir: str, labels) -> dict[str, DataFrame]:
    return cleaning.clean_tables(read_raw_tables(spark, data_dir, labels), labels)


def _order_features(spark: SparkSession, data_dir: str, check: bool = False,
                    categories: bool = False) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Order features over the cleaned inputs.

    The feature-table queries run the fail-fast preconditions (``check``) and
    carry ``category_count``; reports consume feature tables that passed the
    preconditions when they were built and need no category count.
    """
    tables = _clean(spark, data_dir, FEATURE_INPUTS)
    return features.build_order_features(tables, check=check, with_categories=categories), tables


# -- cleaning ---------------------------------------------------------------

def clean_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer records with ZIP prefixes restored as five-character text."""
    return _clean(spark, data_dir, ["customers"])["customers"]


def clean_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sellers with padded ZIP prefixes and cities folded to plain ASCII."""
    return _clean(spark, data_dir, ["sellers"])["sellers"]


def clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders with strictly parsed times and three anomaly flags."""
    return _clean(spark, data_dir, ["orders"])["orders"]


def clean_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments typed as cents with zero-installment and missing-first-payment flags."""
    return _clean(spark, data_dir, ["order_payments"])["order_payments"]


def clean_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order items with a parsed shipping limit and exact-cent money."""
    return _clean(spark, data_dir, ["order_items"])["order_items"]


def clean_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest review of each order, with parsed dates and a comment marker."""
    return _clean(spark, data_dir, ["order_reviews"])["order_reviews"]


def clean_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products with fixed column names, flagged zero weights and named missing categories."""
    return _clean(spark, data_dir, ["products"])["products"]


def clean_geolocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per ZIP prefix with median in-box coordinates and modal city and state."""
    return _clean(spark, data_dir, ["geolocation"])["geolocation"]


def clean_translation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category translations plus the fixed additions whose key is absent."""
    return _clean(spark, data_dir, ["translation"])["translation"]


# -- features ---------------------------------------------------------------

def order_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per order with customer columns, child totals, flags and derived measures."""
    return _order_features(spark, data_dir, check=True, categories=True)[0]


def customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per person, including people without orders."""
    orders, tables = _order_features(spark, data_dir, check=True, categories=True)
    return features.build_customer_features(tables["customers"], orders)


def product_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per catalog product with sales and a once-per-order rating."""
    orders, tables = _order_features(spark, data_dir, check=True, categories=True)
    return features.build_product_features(tables["products"], tables["order_items"],
                                           tables["translation"], orders)


def order_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slim order grain of orders that have a customer record."""
    tables = _clean(spark, data_dir, ["orders", "customers", "order_items", "order_payments",
                                      "order_reviews"])
    return features.build_order_metrics(tables)


def customer_order_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order's rank in its buyer's history and the running payment total."""
    tables = _clean(spark, data_dir, ["orders", "customers", "order_items", "order_payments"])
    return features.build_customer_order_sequence(tables).drop("order_status")


def input_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violated preconditions of the feature build; no row means the build may start."""
    return features.precondition_violations(_clean(spark, data_dir, FEATURE_INPUTS))


# -- reports ----------------------------------------------------------------

def select_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered and shipped orders purchased during 2022, end day inclusive."""
    orders, _ = _order_features(spark, data_dir)
    return reports.select_orders(orders, ["delivered", "shipped"], "2022-01-01", "2022-12-31") \
        .select("order_id", "order_status", "order_purchase_timestamp")


def overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Single-row overview of all orders."""
    return reports.overview(_order_features(spark, data_dir)[0])


def monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per purchase month: orders, buyers, money, reviews, growth and running revenue."""
    return reports.monthly_sales(_order_features(spark, data_dir)[0])


def _enriched(spark: SparkSession, data_dir: str) -> tuple[DataFrame, dict[str, DataFrame]]:
    orders, tables = _order_features(spark, data_dir)
    return reports.enriched_items(orders, tables["order_items"], tables["products"],
                                  tables["translation"]), tables


def enriched_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items of all orders with buyer, review, delivery outcome and display category."""
    return _enriched(spark, data_dir)[0]


def category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per display category: units, orders, money, once-per-order rating and revenue rank."""
    return reports.category_sales(_enriched(spark, data_dir)[0])


def product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sold product: units, orders, category, price, revenue and rating."""
    return reports.product_sales(_enriched(spark, data_dir)[0])


def seller_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per seller: items, money and once-per-order delivery and rating measures."""
    enriched, _ = _enriched(spark, data_dir)
    sellers = _clean(spark, data_dir, ["sellers"])["sellers"]
    return reports.seller_performance(enriched, sellers)


def customer_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per purchase month: active, new and returning persons."""
    return reports.customer_activity(_order_features(spark, data_dir)[0])


def customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly acquisition cohorts with zero-filled retention per month offset."""
    return reports.customer_cohorts(_order_features(spark, data_dir)[0])


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per person: recency, frequency and monetary value as of the day after the last purchase."""
    return reports.customer_rfm(_order_features(spark, data_dir)[0])


def geography_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer state, unknown state included."""
    return reports.geography_performance(_order_features(spark, data_dir)[0])


def review_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review volume, score and comments by delivery outcome."""
    return reports.review_delivery(_order_features(spark, data_dir)[0])


def delivered_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered orders per purchase month with revenue, payments and running revenue."""
    tables = _clean(spark, data_dir, ["orders", "customers", "order_items", "order_payments"])
    return reports.delivered_monthly(features.build_customer_order_sequence(tables))


def retention_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort by month-offset grid of retention rates."""
    return reports.retention_matrix(customer_cohorts(spark, data_dir))


def leaderboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 15 categories and sellers by revenue and top 10 products by units."""
    enriched, _ = _enriched(spark, data_dir)
    sellers = _clean(spark, data_dir, ["sellers"])["sellers"]
    return reports.leaderboards(reports.category_sales(enriched), reports.product_sales(enriched),
                                reports.seller_performance(enriched, sellers))


# -- data quality -------------------------------------------------------------

def _raw(spark: SparkSession, data_dir: str, labels=None) -> dict[str, DataFrame]:
    return read_raw_tables(spark, data_dir, labels)


def _gate(spark: SparkSession, findings: DataFrame, purpose: str) -> DataFrame:
    """Write the findings first, then fail on any error; return the written findings."""
    path = new_work_dir(spark, purpose)
    findings.write.mode("errorifexists").parquet(path)
    written = spark.read.parquet(path)
    require_quality(written)
    return written


def raw_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality findings on the raw tables; the refresh stops on any error."""
    return _gate(spark, quality_rules.raw_gate_findings(_raw(spark, data_dir)), "raw-findings")


def clean_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality findings on the cleaned tables, with review and ZIP grains and ZIP format."""
    cleaned = _clean(spark, data_dir, list(cleaning.CLEANERS))
    return _gate(spark, quality_rules.clean_gate_findings(cleaned), "clean-findings")


def dq_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns with nulls on every raw table."""
    return quality_rules.missing_report(_raw(spark, data_dir))


def dq_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw tables that hold repeated rows."""
    return quality_rules.duplicates_report(_raw(spark, data_dir))


def dq_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null and repeated keys of review and geolocation keys."""
    return quality_rules.unique_report(_raw(spark, data_dir, ["order_reviews", "geolocation"]))


def dq_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Absent columns and columns of an unexpected logical type."""
    return quality_rules.type_report(_raw(spark, data_dir))


def dq_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values outside inclusive bounds for amounts, scores, installments, weights, coordinates."""
    return quality_rules.range_report(_raw(spark, data_dir))


def dq_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values outside allowed lists and spellings that collide after folding."""
    return quality_rules.categorical_report(_raw(spark, data_dir))


def dq_date_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose later order or review date precedes the earlier one."""
    return quality_rules.date_order_report(_raw(spark, data_dir, ["orders", "order_reviews"]))


def dq_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values outside interquartile fences from exact interpolated quartiles."""
    return quality_rules.outlier_report(_raw(spark, data_dir), approx=False)


def dq_outliers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interquartile fences from bounded-memory quartile sketches, coordinates included."""
    return quality_rules.outlier_report(_raw(spark, data_dir), approx=True)


def dq_referential(spark: SparkSession, data_dir: str) -> DataFrame:
    """Child rows whose non-null key has no parent, for order, catalog and ZIP links."""
    return quality_rules.referential_report(_raw(spark, data_dir))


def dq_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide non-blocking audit under the long rule list, parents without children included."""
    return quality_rules.audit_findings(_raw(spark, data_dir))


def table_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations of the load constraints of the cleaned tables."""
    return quality_rules.constraint_violations(_clean(spark, data_dir, list(cleaning.CLEANERS)),
                                               read_raw_tables(spark, data_dir))


# -- SQL reports --------------------------------------------------------------

def _order_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_metrics(spark, data_dir)


def recent_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 most recently purchased delivered orders with payment and outcome."""
    return sql_reports.recent_deliveries(_order_metrics(spark, data_dir))


def repeat_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persons with more than one order, with order count and observed spend."""
    return sql_reports.repeat_customers(_order_metrics(spark, data_dir))


def status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order status: orders, lateness and freight relative to item value."""
    return sql_reports.status_summary(_order_metrics(spark, data_dir))


def review_by_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviewed orders and mean score per delivery outcome."""
    return sql_reports.review_by_outcome(_order_metrics(spark, data_dir))


def above_average_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 100 orders by payment among those above the mean order payment."""
    return sql_reports.above_average_orders(_order_metrics(spark, data_dir))


# -- star schema ----------------------------------------------------------------

def _star(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    cleaned = _clean(spark, data_dir, list(cleaning.CLEANERS))
    return warehouse.build_star(cleaned, features.build_order_metrics(cleaned))


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per person with a dense surrogate key."""
    return warehouse.dim_customer(_clean(spark, data_dir, ["customers"])["customers"])


def customer_address_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The successive delivery ZIPs of each person, with the period in which each was valid."""
    t = _clean(spark, data_dir, ["orders", "customers"])
    return address_history.customer_address_history(t["orders"], t["customers"])


def dim_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ZIP prefix seen in geolocation, customers or sellers, covered or not."""
    t = _clean(spark, data_dir, ["geolocation", "customers", "sellers"])
    return warehouse.dim_geography(t["geolocation"], t["customers"], t["sellers"])


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products with native and English category, attributes and zero-weight flag."""
    t = _clean(spark, data_dir, ["products", "translation"])
    return warehouse.dim_product(t["products"], t["translation"])


def dim_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sellers with folded city, state and the geography key of their ZIP."""
    t = _clean(spark, data_dir, ["geolocation", "customers", "sellers"])
    geography = warehouse.dim_geography(t["geolocation"], t["customers"], t["sellers"])
    return warehouse.dim_seller(t["sellers"], geography)


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per day between the earliest and latest order date."""
    return warehouse.dim_date(_clean(spark, data_dir, ["orders"])["orders"])


def fact_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order-grain fact with customer, geography and five date keys."""
    return _star(spark, data_dir)["fact_orders"]


def fact_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item-grain fact with customer, product, seller and purchase-date keys."""
    return _star(spark, data_dir)["fact_order_items"]


def star_category_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units and revenue per purchase year, month and English category."""
    star = _star(spark, data_dir)
    return sql_reports.star_category_months(star["fact_order_items"], star["dim_date"],
                                            star["dim_product"])


# -- order events ---------------------------------------------------------------


def _ingest(spark: SparkSession, data_dir: str) -> stream_ingest.IngestPaths:
    paths = stream_ingest.IngestPaths.under(new_work_dir(spark, "event-ingest"))
    stream_ingest.run_ingest(spark, table_path(data_dir, "order_event_messages"), paths)
    return paths


def event_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The event store after streaming the whole message log from the earliest offset."""
    return stream_ingest.read_store(spark, _ingest(spark, data_dir))


def event_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected messages with raw bytes and reason, once per topic, partition and offset."""
    return stream_ingest.read_quarantine(spark, _ingest(spark, data_dir))


def event_ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inserted, duplicate and rejected counts of a first ingest run over the whole log."""
    return stream_ingest.ingest_counts(spark, _ingest(spark, data_dir))


def event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored events and distinct orders per event type."""
    return stream_ingest.event_counts(stream_ingest.read_store(spark, _ingest(spark, data_dir)))


def order_tracking(spark: SparkSession, data_dir: str) -> DataFrame:
    """The state of every order after streaming the whole message log."""
    root = new_work_dir(spark, "order-tracking")
    tracking.track_orders(spark, table_path(data_dir, "order_event_messages"), root)
    return tracking.tracked_orders(spark, root)


# -- profiling and diagnostics ------------------------------------------------------

def _profile(spark: SparkSession, data_dir: str, labels, approx: bool) -> DataFrame:
    raw = _raw(spark, data_dir, labels)
    frames = [profile.table_profile(df, label, approx) for label, df in raw.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact per-column profile of the nine raw tables."""
    return _profile(spark, data_dir, None, approx=False)


def table_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of the largest raw tables with sketched distinct counts and medians."""
    return _profile(spark, data_dir, ["geolocation", "order_items", "order_payments", "orders",
                                      "order_reviews"], approx=True)


def null_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order status against missing approval, carrier and delivery dates, with margins."""
    return diagnostics.null_crosstab(_raw(spark, data_dir, ["orders"])["orders"])


def date_gap_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size of date inversions in day buckets."""
    return diagnostics.date_gap_buckets(_clean(spark, data_dir, ["orders"])["orders"])


def sequence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose payment sequence is not exactly 1..n."""
    return diagnostics.sequence_gaps(_raw(spark, data_dir, ["order_payments"])["order_payments"])


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders with several review rows and whether their scores disagree."""
    return diagnostics.duplicate_conflicts(_raw(spark, data_dir, ["order_reviews"])["order_reviews"])


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seller city spellings that collide after folding."""
    return diagnostics.spelling_variants(_raw(spark, data_dir, ["sellers"])["sellers"])


def anomaly_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offending rows, sibling rows and top groups per known anomaly."""
    return diagnostics.anomaly_drilldown(_raw(spark, data_dir, [
        "order_payments", "products", "order_items", "geolocation", "translation"]))


def _three_features(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return features.build_feature_tables(_clean(spark, data_dir, FEATURE_INPUTS), check=False)


def feature_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coverage counts of the feature tables and negative intervals."""
    built = _three_features(spark, data_dir)
    return diagnostics.feature_coverage(built["order_features"], built["customer_features"],
                                        built["product_features"])


def payment_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose payments differ from items plus freight, or with negative intervals."""
    return diagnostics.payment_mismatches(_order_features(spark, data_dir)[0])


def value_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency tables of review score, items per order and orders per person."""
    built = _three_features(spark, data_dir)
    return diagnostics.value_distribution(built["order_features"], built["customer_features"])


def delivery_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fifty equal-width bins of delivery duration in days."""
    return diagnostics.delivery_histogram(_order_features(spark, data_dir)[0])


def seller_customer_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Great-circle distance between seller and customer ZIP centroids per item."""
    orders, tables = _order_features(spark, data_dir)
    extra = _clean(spark, data_dir, ["sellers", "geolocation"])
    return diagnostics.seller_customer_distance(tables["order_items"], extra["sellers"], orders,
                                                extra["geolocation"])


# -- reconciliation ----------------------------------------------------------------

def frame_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mismatches between the order metrics computed in SQL and the order features."""
    tables = _clean(spark, data_dir, FEATURE_INPUTS)
    actual = sql_reports.run(spark, "order_metrics", orders=tables["orders"],
                             customers=tables["customers"], order_items=tables["order_items"],
                             order_payments=tables["order_payments"],
                             order_reviews=tables["order_reviews"])
    expected = features.build_order_features(tables, check=False).select(
        *features.ORDER_METRIC_COLUMNS)
    return diff_frames(actual, expected, ["order_id"])


def reconcile_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenues tie to the selected items; counts to orders; retention starts at one."""
    orders, tables = _order_features(spark, data_dir)
    selected = reports.select_orders(orders)
    sellers = _clean(spark, data_dir, ["sellers"])["sellers"]
    built = reports.build_reports(orders, tables["order_items"], tables["products"],
                                  tables["translation"], sellers)
    return reconcile.report_checks(selected, tables["order_items"], built)


def reconcile_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw table against its cleaned form: columns kept, added or removed, nulls and rows."""
    raw = _raw(spark, data_dir)
    return reconcile.cleaning_comparison(raw, cleaning.clean_tables(raw))


# -- refresh jobs ----------------------------------------------------------------

def raw_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read, fingerprint and snapshot the nine raw tables; rows and columns per table."""
    return refresh.raw_ingest(spark, data_dir, new_work_dir(spark, "raw-ingest"))


def source_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Byte size and SHA-256 of every input file, checked for changes during the run."""
    return refresh.fingerprint_sources(spark, data_dir, new_work_dir(spark, "fingerprint"))


def cleaning_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean all nine raw tables, write the cleaned layer; rows in and out per table."""
    return refresh.cleaning_run(spark, _raw(spark, data_dir), new_work_dir(spark, "cleaning"))


def feature_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, reconcile and publish the three feature tables; the twenty checks."""
    return refresh.feature_build(spark, _clean(spark, data_dir, FEATURE_INPUTS),
                                 new_work_dir(spark, "features"))


def database_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the cleaned tables into a fresh catalog database, verified; rows per table."""
    cleaned = _clean(spark, data_dir, list(cleaning.CLEANERS))
    return refresh.database_load(spark, cleaned, f"emporium_load_{uuid.uuid4().hex[:8]}",
                                 raw=read_raw_tables(spark, data_dir))


def warehouse_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the star schema as a new version; the nine exact checks."""
    cleaned = _clean(spark, data_dir, list(cleaning.CLEANERS))
    return refresh.warehouse_refresh(spark, cleaned, new_work_dir(spark, "star"), "v1")


def report_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ten business reports over all orders as CSV; rows per report."""
    orders, tables = _order_features(spark, data_dir)
    tables = {**tables, "sellers": _clean(spark, data_dir, ["sellers"])["sellers"]}
    return refresh.report_bundle(spark, orders, tables, new_work_dir(spark, "reports"))


def gated_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole gated batch refresh for one new run; its stages with their tables and seconds."""
    return gated.gated_refresh(spark, data_dir, new_work_dir(spark, "refresh"), run_id="refresh")


# -- models ------------------------------------------------------------------------


def monthly_revenue_entry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue, order growth and running revenue of delivered orders."""
    orders, _ = _order_features(spark, data_dir)
    return reports.monthly_sales(reports.select_orders(orders, ["delivered"]))

