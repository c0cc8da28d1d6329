"""The marketplace's quality rules, stated as configuration over the generic checks.

``raw_gate_findings`` and ``clean_gate_findings`` are the two blocking gates of
a refresh; ``audit_findings`` is the wider non-blocking audit; and
``constraint_violations`` states the load constraints of the cleaned tables
as a violations report.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.functions.money import nan_to_null
from emporium.operators import quality as dq
from emporium.schemas import ORDER_STATUSES, PAYMENT_TYPES, RAW_REQUIRED
from emporium.sources.tables import MissingInputError

GATE_KEYS = [
    ("customers", ["customer_id"]),
    ("orders", ["order_id"]),
    ("products", ["product_id"]),
    ("sellers", ["seller_id"]),
    ("order_items", ["order_id", "order_item_id"]),
    ("order_payments", ["order_id", "payment_sequential"]),
    ("translation", ["product_category_name"]),
]

GATE_LINKS = [
    ("orders", "customers", "customer_id"),
    ("order_items", "orders", "order_id"),
    ("order_items", "products", "product_id"),
    ("order_items", "sellers", "seller_id"),
    ("order_payments", "orders", "order_id"),
    ("order_reviews", "orders", "order_id"),
]

GATE_RANGES = [
    ("order_items", "price", 0, None),
    ("order_items", "freight_value", 0, None),
    ("order_payments", "payment_value", 0, None),
    ("order_reviews", "review_score", 1, 5),
]

GATE_DATE_PAIRS = [
    ("order_approved_at", "order_delivered_carrier_date"),
    ("order_delivered_carrier_date", "order_delivered_customer_date"),
]

ZIP_COLUMNS = {"customers": "customer_zip_code_prefix", "sellers": "seller_zip_code_prefix",
               "geolocation": "geolocation_zip_code_prefix"}


def _spark(tables: Mapping[str, DataFrame]) -> SparkSession:
    return next(iter(tables.values())).sparkSession


def _require(tables: Mapping[str, DataFrame]) -> None:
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


def gate_findings(tables: Mapping[str, DataFrame], cleaned: bool = False) -> DataFrame:
    """Findings of the refresh gate over the nine tables, raw or cleaned.

    Row rules of each table share one aggregate; duplicates, keys and links
    are one grouped aggregate or anti join each.
    """
    _require(tables)
    row_rules: dict[str, list[dq.RowRule]] = {label: dq.missing_rules(df)
                                              for label, df in tables.items()}
    for child, _parent, column in GATE_LINKS:
        row_rules[child].append(dq.null_foreign_key_rule(column))
    for label, column, lo, hi in GATE_RANGES:
        row_rules[label].append(dq.range_rule(column, lo, hi))
    for earlier, later in GATE_DATE_PAIRS:
        row_rules["orders"].append(dq.date_order_rule(earlier, later, severity="warning"))
    keys = list(GATE_KEYS)
    if cleaned:
        keys += [("order_reviews", ["order_id"]), ("geolocation", ["geolocation_zip_code_prefix"])]
        for label, column in ZIP_COLUMNS.items():
            row_rules[label].append(dq.zip_format_rule(column))
    frames = [dq.row_rule_findings(tables[label], label, rules) for label, rules in row_rules.items()]
    frames += [dq.duplicates(df, label) for label, df in tables.items()]
    frames += [dq.unique_values(tables[label], label, key) for label, key in keys]
    frames += [dq.referential(tables[child], tables[parent], child, column, parent_table=parent)
               for child, parent, column in GATE_LINKS]
    return dq.union_findings(_spark(tables), frames)


def raw_gate_findings(raw: Mapping[str, DataFrame]) -> DataFrame:
    return gate_findings(raw, cleaned=False)


def clean_gate_findings(cleaned: Mapping[str, DataFrame]) -> DataFrame:
    return gate_findings(cleaned, cleaned=True)


# -- single-check reports over the raw tables ------------------------------------

def missing_report(raw: Mapping[str, DataFrame], threshold: float = 0.0) -> DataFrame:
    return dq.union_findings(_spark(raw), [dq.missing_values(df, label, threshold)
                                           for label, df in raw.items()])


def duplicates_report(raw: Mapping[str, DataFrame]) -> DataFrame:
    return dq.union_findings(_spark(raw), [dq.duplicates(df, label) for label, df in raw.items()])


UNIQUE_KEYS = [
    ("order_reviews", ["order_id"]),
    ("order_reviews", ["review_id"]),
    ("order_reviews", ["review_id", "order_id"]),
    ("geolocation", ["geolocation_zip_code_prefix"]),
]


def unique_report(raw: Mapping[str, DataFrame]) -> DataFrame:
    return dq.union_findings(_spark(raw), [dq.unique_values(raw[label], label, key)
                                           for label, key in UNIQUE_KEYS])


TYPE_RULES = [
    ("order_items", "price", "float"),
    ("order_items", "order_item_id", "integer"),
    ("order_payments", "payment_installments", "integer"),
    ("order_payments", "payment_value", "float"),
    ("order_reviews", "review_score", "integer"),
    ("products", "product_weight_g", "float"),
    ("products", "product_weight", "integer"),
    ("customers", "customer_zip_code_prefix", "integer"),
    ("geolocation", "geolocation_lat", "float"),
    ("orders", "order_purchase_timestamp", "datetime"),
    ("order_items", "shipping_limit_date", "datetime"),
]


def type_report(raw: Mapping[str, DataFrame]) -> DataFrame:
    return dq.union_findings(_spark(raw), [dq.data_type(raw[label], label, column, expected)
                                           for label, column, expected in TYPE_RULES])


RANGE_RULES = [
    ("order_items", "price", 0, None),
    ("order_items", "freight_value", 0, None),
    ("order_payments", "payment_value", 0, None),
    ("order_reviews", "review_score", 1, 5),
    ("order_payments", "payment_installments", 1, None),
    ("products", "product_weight_g", 1, None),
    ("geolocation", "geolocation_lat", -33.8, 5.3),
    ("geolocation", "geolocation_lng", -73.9, -34.8),
]


def _fused(raw: Mapping[str, DataFrame], rules: list[tuple[str, dq.RowRule]]) -> DataFrame:
    by_table: dict[str, list[dq.RowRule]] = {}
    for label, rule in rules:
        by_table.setdefault(label, []).append(rule)
    return dq.union_findings(_spark(raw), [dq.row_rule_findings(raw[label], label, rs)
                                           for label, rs in by_table.items()])


def range_report(raw: Mapping[str, DataFrame]) -> DataFrame:
    return _fused(raw, [(label, dq.range_rule(c, lo, hi)) for label, c, lo, hi in RANGE_RULES])


CATEGORICAL_RULES = [
    ("orders", "order_status", ORDER_STATUSES),
    ("order_payments", "payment_type", PAYMENT_TYPES),
    ("sellers", "seller_city", None),
    ("customers", "customer_city", None),
    ("geolocation", "geolocation_city", None),
]


def categorical_report(raw: Mapping[str, DataFrame]) -> DataFrame:
    return dq.union_findings(_spark(raw), [dq.categorical(raw[label], label, column, allowed)
                                           for label, column, allowed in CATEGORICAL_RULES])


DATE_ORDER_RULES = [
    ("orders", "order_purchase_timestamp", "order_approved_at"),
    ("orders", "order_approved_at", "order_delivered_carrier_date"),
    ("orders", "order_delivered_carrier_date", "order_delivered_customer_date"),
    ("orders", "order_purchase_timestamp", "order_delivered_customer_date"),
    ("order_reviews", "review_creation_date", "review_answer_timestamp"),
]


def date_order_report(raw: Mapping[str, DataFrame]) -> DataFrame:
    return _fused(raw, [(label, dq.date_order_rule(a, b)) for label, a, b in DATE_ORDER_RULES])


OUTLIER_COLUMNS = [
    ("order_items", "price"),
    ("order_items", "freight_value"),
    ("order_payments", "payment_value"),
    ("products", "product_weight_g"),
]

APPROX_OUTLIER_COLUMNS = OUTLIER_COLUMNS + [("geolocation", "geolocation_lat"),
                                            ("geolocation", "geolocation_lng")]


def outlier_report(raw: Mapping[str, DataFrame], approx: bool = False) -> DataFrame:
    columns = APPROX_OUTLIER_COLUMNS if approx else OUTLIER_COLUMNS
    return dq.union_findings(_spark(raw), [dq.outliers(raw[label], label, column, 1.5, approx)
                                           for label, column in columns])


REFERENTIAL_LINKS = [
    ("orders", "customer_id", "customers", "customer_id"),
    ("order_items", "order_id", "orders", "order_id"),
    ("order_items", "product_id", "products", "product_id"),
    ("order_items", "seller_id", "sellers", "seller_id"),
    ("order_payments", "order_id", "orders", "order_id"),
    ("order_reviews", "order_id", "orders", "order_id"),
    ("products", "product_category_name", "translation", "product_category_name"),
    ("customers", "customer_zip_code_prefix", "geolocation", "geolocation_zip_code_prefix"),
    ("sellers", "seller_zip_code_prefix", "geolocation", "geolocation_zip_code_prefix"),
]


def referential_report(raw: Mapping[str, DataFrame]) -> DataFrame:
    return dq.union_findings(_spark(raw), [
        dq.referential(raw[child], raw[parent], child, c, pc, parent)
        for child, c, parent, pc in REFERENTIAL_LINKS])


AUDIT_KEYS = [
    ("customers", ["customer_id"]), ("orders", ["order_id"]), ("products", ["product_id"]),
    ("sellers", ["seller_id"]), ("order_items", ["order_id", "order_item_id"]),
    ("order_reviews", ["order_id"]), ("order_reviews", ["review_id"]),
    ("translation", ["product_category_name"]),
]

AUDIT_TYPES = [
    ("customers", "customer_zip_code_prefix", "text"),
    ("sellers", "seller_zip_code_prefix", "text"),
    ("geolocation", "geolocation_zip_code_prefix", "text"),
    ("order_items", "shipping_limit_date", "datetime"),
    ("order_reviews", "review_creation_date", "datetime"),
    ("order_reviews", "review_answer_timestamp", "datetime"),
    ("orders", "order_purchase_timestamp", "datetime"),
    ("orders", "order_approved_at", "datetime"),
    ("orders", "order_delivered_carrier_date", "datetime"),
    ("orders", "order_delivered_customer_date", "datetime"),
    ("orders", "order_estimated_delivery_date", "datetime"),
]

AUDIT_RANGES = [
    ("order_payments", "payment_installments", 1, None),
    ("order_payments", "payment_value", 0.01, None),
    ("order_items", "price", 0.01, None),
    ("order_items", "freight_value", 0.01, None),
    ("products", "product_weight_g", 1, None),
    ("order_reviews", "review_score", 1, 5),
    ("geolocation", "geolocation_lat", -33.8, 5.3),
    ("geolocation", "geolocation_lng", -73.9, -34.8),
]

AUDIT_CATEGORICALS = [
    ("orders", "order_status"), ("order_payments", "payment_type"),
    ("customers", "customer_state"), ("customers", "customer_city"),
    ("sellers", "seller_state"), ("sellers", "seller_city"),
    ("geolocation", "geolocation_state"), ("geolocation", "geolocation_city"),
    ("products", "product_category_name"),
]

AUDIT_CHILDLESS = [
    ("orders", "order_items", "order_id"),
    ("orders", "order_payments", "order_id"),
    ("orders", "order_reviews", "order_id"),
]


def audit_findings(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Wide non-blocking audit: every generic check under the long rule list."""
    spark = _spark(raw)
    rules = ([(label, r) for label, df in raw.items() for r in dq.missing_rules(df)]
             + [(label, dq.range_rule(c, lo, hi)) for label, c, lo, hi in AUDIT_RANGES]
             + [(label, dq.date_order_rule(a, b)) for label, a, b in DATE_ORDER_RULES])
    frames = [_fused(raw, rules)]
    frames += [dq.duplicates(df, label) for label, df in raw.items()]
    frames += [dq.unique_values(raw[label], label, key) for label, key in AUDIT_KEYS]
    frames += [dq.data_type(raw[label], label, column, expected)
               for label, column, expected in AUDIT_TYPES]
    frames += [dq.categorical(raw[label], label, column) for label, column in AUDIT_CATEGORICALS]
    frames += [outlier_report(raw)]
    frames += [referential_report(raw)]
    frames += [dq.childless_parents(raw[parent], raw[child], parent, column)
               for parent, child, column in AUDIT_CHILDLESS]
    return dq.union_findings(spark, frames).withColumn(
        "severity", F.when(F.col("severity") == "error", F.lit("warning"))
        .otherwise(F.col("severity")))


# -- load constraints --------------------------------------------------------------

CONSTRAINT_KEYS = {
    "customers": ["customer_id"], "orders": ["order_id"],
    "order_items": ["order_id", "order_item_id"],
    "order_payments": ["order_id", "payment_sequential"], "order_reviews": ["order_id"],
    "products": ["product_id"], "sellers": ["seller_id"],
    "geolocation": ["geolocation_zip_code_prefix"], "translation": ["product_category_name"],
}

CONSTRAINT_LINKS = GATE_LINKS

CONSTRAINT_NOT_NULL = {
    "customers": ["customer_unique_id"],
    "orders": ["customer_id", "order_status", "order_purchase_timestamp"],
    "order_items": ["product_id", "seller_id"],
    "order_reviews": ["review_id"],
}

MONEY_COLUMNS = [("order_items", "price"), ("order_items", "freight_value"),
                 ("order_payments", "payment_value")]


def constraint_violations(cleaned: Mapping[str, DataFrame], raw: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """One row (table, column, kind, count) per violated load constraint.

    A null passes every check except ``not_null`` and ``primary_key``. Cleaned amounts are
    whole cents; whether their sources were is seen in the ``raw`` tables, where given.
    """
    spark = _spark(cleaned)
    rules: list[tuple[str, dq.RowRule]] = []

    def rule(label, column, kind, violation):
        rules.append((label, dq.RowRule(kind, column, "error", violation, kind)))

    for label, columns in CONSTRAINT_NOT_NULL.items():
        for c in columns:
            rule(label, c, "not_null", F.col(c).isNull())
    for label, df in cleaned.items():
        for c in df.columns:
            if c.startswith("flag_") or c == "has_comment":
                rule(label, c, "not_null", F.col(c).isNull())
    for label, column in ZIP_COLUMNS.items():
        rule(label, column, "zip_format", ~F.col(column).cast("string").rlike("^[0-9]{5}$"))
    for label, column in MONEY_COLUMNS:
        rule(label, column, "non_negative", F.col(column) < 0)
    rule("order_items", "order_item_id", "positive", F.col("order_item_id") <= 0)
    rule("order_payments", "payment_sequential", "positive", F.col("payment_sequential") <= 0)
    rule("order_reviews", "review_score", "score_range",
         (F.col("review_score") < 1) | (F.col("review_score") > 5))
    frames = [_fused(cleaned, rules)]
    if raw:
        exact = {column: nan_to_null(column).try_cast("decimal(38,10)") for _, column in MONEY_COLUMNS}
        frames.append(_fused(raw, [(label, dq.RowRule("cents", column, "error", exact[column] != F.round(
            exact[column], 2), "cents")) for label, column in MONEY_COLUMNS]))
    for label, key in CONSTRAINT_KEYS.items():
        found = dq.unique_values(cleaned[label], label, key)
        frames.append(dq.shape_findings(
            found.groupBy("table", "column").agg(F.sum("count").alias("count"))
            .select("table", F.lit("primary_key").alias("check"), "column", "count",
                    F.lit(None).cast("double").alias("percent"),
                    F.lit("error").alias("severity"), F.lit("").alias("message"))))
    for child, parent, column in CONSTRAINT_LINKS:
        frames.append(dq.shape_findings(dq.referential(cleaned[child], cleaned[parent], child, column)
                                        .withColumn("check", F.lit("foreign_key"))))
    found = dq.union_findings(spark, frames)
    return found.where(F.col("count") > 0).select(
        "table", "column", F.col("check").alias("kind"), "count")
