"""Cleaners, text folding and quality checks on small tables built here, odd rows included."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from emporium.functions.text import fold_text, python_fold
from emporium.operators import quality as dq
from emporium.plans import cleaning, quality_rules
from tests.fixtures import cleaned_tables, raw_tables


def test_zip_padding_never_cuts_and_keeps_null(spark):
    df = spark.createDataFrame([("a", 123), ("b", 123456), ("c", None), ("d", 12345)],
                               "customer_id string, customer_zip_code_prefix bigint")
    df = df.withColumns({"customer_unique_id": F.lit("u"), "customer_city": F.lit(" X "),
                         "customer_state": F.lit("SP")})
    out = {r.customer_id: r for r in cleaning.clean_customers(df).collect()}
    assert out["a"].customer_zip_code_prefix == "00123"
    assert out["b"].customer_zip_code_prefix == "123456"
    assert out["c"].customer_zip_code_prefix is None
    assert out["d"].customer_zip_code_prefix == "12345"
    assert out["a"].customer_city == " X "


def test_fold_matches_python_rule(spark):
    values = [" Sãó  X\t", "d´oeste", "ﬁ½Ⅻ𝐀", "İstanbul", "　tóquio ", "ß", "", None,
              "São Paulo", "SAO PAULO", "a/b @ c.com"]
    rows = spark.createDataFrame([(v,) for v in values], "v string").select(
        "v", fold_text("v").alias("f")).collect()
    assert all(r.f == python_fold(r.v) for r in rows)
    folded = {r.v: r.f for r in rows}
    assert folded[" Sãó  X\t"] == "sao  x" and folded["d´oeste"] == "d oeste"
    again = spark.createDataFrame([(python_fold(v),) for v in values], "v string").select(
        fold_text("v").alias("f")).collect()
    assert [r.f for r in again] == [python_fold(python_fold(v)) for v in values]
    assert folded["São Paulo"] == python_fold("sao paulo")


def test_clean_orders_flags_are_never_null(spark):
    cleaned = {r.order_id: r for r in cleaned_tables(spark)["orders"].collect()}
    assert cleaned["o1"].flag_carrier_before_approval is True
    assert cleaned["o3"].flag_carrier_before_approval is False
    assert cleaned["o3"].flag_delivery_before_carrier is False
    assert cleaned["o3"].flag_delivered_missing_date is False
    assert cleaned["o1"].order_purchase_timestamp == dt.datetime(2020, 1, 1)


def test_unparseable_time_fails(spark):
    raw = raw_tables(spark)["orders"].withColumn(
        "order_approved_at", F.when(F.col("order_id") == "o2", F.lit("not a date"))
        .otherwise(F.col("order_approved_at")))
    with pytest.raises(Exception):
        cleaning.clean_orders(raw).collect()


def test_latest_review_wins_and_null_answer_counts_as_latest(spark):
    raw = spark.createDataFrame([
        ("r1", "o1", 1, None, None, "2020-01-01 00:00:00", "2020-01-02 00:00:00"),
        ("r2", "o1", 5, None, "", "2020-01-01 00:00:00", "2020-01-03 00:00:00"),
        ("r3", "o2", 2, None, None, "2020-01-01 00:00:00", None),
        ("r4", "o2", 4, "t", None, "2020-01-01 00:00:00", "2020-01-09 00:00:00"),
        ("r5", "o3", 3, None, None, "2020-01-01 00:00:00", "2020-01-05 00:00:00"),
        ("r6", "o3", 4, None, None, "2020-01-01 00:00:00", "2020-01-05 00:00:00"),
        ("r6", "o3", 4, None, None, "2020-01-01 00:00:00", "2020-01-05 00:00:00"),
    ], "review_id string, order_id string, review_score bigint, review_comment_title string, "
       "review_comment_message string, review_creation_date string, review_answer_timestamp string")
    kept = {r.order_id: r for r in cleaning.clean_reviews(raw).collect()}
    assert kept["o1"].review_score == 5 and kept["o1"].has_comment is True
    assert kept["o2"].review_id == "r3" and kept["o2"].has_comment is False
    assert kept["o3"].review_id == "r6"
    assert len(kept) == 3


def test_zero_weight_is_flagged_and_nulled(spark):
    products = {r.product_id: r for r in cleaned_tables(spark)["products"].collect()}
    assert products["p2"].flag_zero_weight and products["p2"].product_weight_g is None
    assert not products["p1"].flag_zero_weight and products["p1"].product_weight_g == 100.0
    assert "product_name_length" in cleaned_tables(spark)["products"].columns


def test_translation_additions_are_idempotent(spark):
    once = cleaning.clean_translation(raw_tables(spark)["translation"])
    twice = cleaning.clean_translation(once)
    assert once.count() == 4 and twice.count() == 4


def test_geolocation_order_box_median_and_mode(spark):
    raw = spark.createDataFrame([
        (1, -10.0, -50.0, "Sao Paulo", "SP"),
        (1, -10.0, -50.0, "Sao Paulo", "SP"),
        (1, -12.0, -52.0, "São Paulo", "RJ"),
        (1, -13.0, -53.0, "campinas", "RJ"),
        (1, -14.0, -54.0, "campinas", "SP"),
        (1, 40.0, -50.0, "outside", "XX"),
        (2, 50.0, 10.0, "nowhere", "XX"),
        (3, None, -50.0, "null lat", "XX"),
    ], "geolocation_zip_code_prefix bigint, geolocation_lat double, geolocation_lng double, "
       "geolocation_city string, geolocation_state string")
    rows = cleaning.clean_geolocation(raw).collect()
    assert len(rows) == 1
    zip1 = rows[0]
    assert zip1.geolocation_zip_code_prefix == "00001"
    assert zip1.geolocation_lat == pytest.approx(-12.5)
    assert zip1.geolocation_lng == pytest.approx(-52.5)
    assert zip1.geolocation_city == "campinas"
    assert zip1.geolocation_state == "RJ"


def _finding(df):
    return {(r.table, r.check, r.column): (r["count"], r.percent) for r in df.collect()}


def test_missing_duplicates_and_keys(spark):
    df = spark.createDataFrame([("a", 1), ("a", 1), ("b", 2), (None, 3)], "id string, seq int")
    assert _finding(dq.missing_values(df, "t")) == {("t", "missing_values", "id"): (1, 25.0)}
    assert _finding(dq.duplicates(df, "t")) == {("t", "duplicates", "all"): (1, 25.0)}
    keys = _finding(dq.unique_values(df, "t", ["id"]))
    assert keys == {("t", "null_key", "id"): (1, 25.0), ("t", "unique_values", "id"): (1, 25.0)}


def test_range_date_order_and_references(spark):
    df = spark.createDataFrame([(-1, "2020-01-02", "2020-01-01"), (0, None, "2020-01-01"),
                                (10, "bad", "2020-01-01"), (None, "2020-01-01", "2020-01-01")],
                               "v int, a string, b string")
    assert _finding(dq.value_range(df, "t", "v", 0, 5))[("t", "invalid_range", "v")][0] == 2
    assert _finding(dq.date_order(df, "t", "a", "b"))[("t", "date_order", "a, b")][0] == 1
    child = spark.createDataFrame([("a",), ("orphan",), (None,)], "k string")
    parent = spark.createDataFrame([("a",)], "k string")
    assert _finding(dq.referential(child, parent, "c", "k"))[("c", "referential_integrity", "k")][0] == 1


def test_data_type_and_categorical(spark):
    df = spark.createDataFrame([(1, " Sao Paulo "), (2, "sao paulo"), (3, "invalid")],
                               "n int, city string")
    assert _finding(dq.data_type(df, "t", "n", "integer")) == {}
    assert ("t", "data_type", "n") in _finding(dq.data_type(df, "t", "n", "float"))
    assert _finding(dq.data_type(df, "t", "absent", "integer"))[("t", "missing_column", "absent")][0] == 3
    found = _finding(dq.categorical(df, "t", "city", ["sao paulo"]))
    assert found[("t", "invalid_category", "city")][0] == 2
    assert found[("t", "inconsistent_category", "city")][0] == 2


def test_outliers_exact_and_empty(spark):
    df = spark.createDataFrame([(1.0,), (1.0,), (1.0,), (1.0,), (100.0,)], "v double")
    assert _finding(dq.outliers(df, "t", "v"))[("t", "outliers", "v")][0] == 1
    empty = spark.createDataFrame([], "v double")
    assert _finding(dq.outliers(empty, "t", "v")) == {}


def test_percent_rounds_half_up(spark):
    df = spark.createDataFrame([(1, 200)], "c long, r long")
    assert df.select(dq.percent_of(F.col("c"), F.col("r"))).first()[0] == 0.5
    df = spark.createDataFrame([(2675, 100000)], "c long, r long")
    assert df.select(dq.percent_of(F.col("c"), F.col("r"))).first()[0] == 2.68


def test_gates_on_fixture(spark):
    raw = raw_tables(spark)
    raw_findings = quality_rules.raw_gate_findings(raw)
    assert raw_findings.where(F.col("severity") == "error").count() == 0
    dq.require_quality(raw_findings)
    cleaned = cleaning.clean_tables(raw)
    assert quality_rules.clean_gate_findings(cleaned).where(F.col("severity") == "error").count() == 0
    assert quality_rules.constraint_violations(cleaned).count() == 0
    broken = dict(raw)
    broken["orders"] = raw["orders"].unionByName(raw["orders"].limit(1))
    with pytest.raises(dq.QualityGateError):
        dq.require_quality(quality_rules.raw_gate_findings(broken))


def test_nan_amounts_and_measures_are_missing(spark):
    raw = raw_tables(spark)
    raw["products"] = raw["products"].withColumn(
        "product_weight_g", F.when(F.col("product_id") == "p3", F.lit(float("nan")))
        .otherwise(F.col("product_weight_g")))
    raw["order_payments"] = raw["order_payments"].withColumn(
        "payment_value", F.when(F.col("payment_sequential") == 3, F.lit(float("nan")))
        .otherwise(F.col("payment_value")))
    cleaned = cleaning.clean_tables(raw)
    p3 = cleaned["products"].where(F.col("product_id") == "p3").first()
    assert p3.product_weight_g is None and p3.flag_zero_weight is False
    paid = cleaned["order_payments"].where(F.col("payment_sequential") == 3).first()
    assert paid.payment_value is None


def test_constraint_kinds_on_a_broken_variant(spark):
    # A made-up broken variant of the fixture: a repeated key, a negative price,
    # a six-digit ZIP, a zero item number, an out-of-range score and an orphan payment.
    raw = raw_tables(spark)
    raw["orders"] = raw["orders"].unionByName(raw["orders"].limit(1))
    raw["order_items"] = raw["order_items"].withColumn(
        "price", F.when(F.col("order_item_id") == 2, F.lit(-1.0)).otherwise(F.col("price"))
    ).withColumn("order_item_id", F.when(F.col("order_id") == "o2", F.col("order_item_id") - 1)
                 .otherwise(F.col("order_item_id")))
    raw["customers"] = raw["customers"].withColumn(
        "customer_zip_code_prefix", F.when(F.col("customer_id") == "c4", F.lit(123456))
        .otherwise(F.col("customer_zip_code_prefix")))
    raw["order_reviews"] = raw["order_reviews"].withColumn("review_score", F.lit(7))
    raw["order_payments"] = raw["order_payments"].withColumn(
        "order_id", F.when(F.col("payment_sequential") == 3, F.lit("ghost")).otherwise(F.col("order_id")))
    found = {(r.table, r.column, r.kind): r["count"]
             for r in quality_rules.constraint_violations(cleaning.clean_tables(raw)).collect()}
    assert found[("orders", "order_id", "primary_key")] == 1
    assert found[("order_items", "price", "non_negative")] == 2
    assert found[("customers", "customer_zip_code_prefix", "zip_format")] == 1
    assert found[("order_items", "order_item_id", "positive")] == 1
    assert found[("order_reviews", "review_score", "score_range")] == 2
    assert found[("order_payments", "order_id", "foreign_key")] == 1


def test_amounts_beyond_whole_cents_are_reported(spark):
    # Made-up prices: half a cent, a missing one and one that doubles cannot state exactly.
    raw = raw_tables(spark)
    raw["order_items"] = raw["order_items"].withColumn("price", F.when(F.col("order_item_id") == 2, F.lit(10.005)).when(
        F.col("order_id") == "o2", F.lit(float("nan"))).otherwise(F.lit(0.07)))
    found = quality_rules.constraint_violations(cleaning.clean_tables(raw), raw).collect()
    assert [(r.table, r.column, r.kind) for r in found] == [("order_items", "price", "cents")]


def test_geolocation_city_and_state_share_one_scan(spark, workdir):
    points = spark.createDataFrame(
        [(1001, -23.5, -46.6, "sao paulo", "SP")] * 2,
        "geolocation_zip_code_prefix int, geolocation_lat double, geolocation_lng double, geolocation_city string, "
        "geolocation_state string")
    points.write.parquet(f"{workdir}/points")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # else the plan shows what is shared only while it runs
    try:
        cleaned = cleaning.clean_geolocation(spark.read.parquet(f"{workdir}/points"))
        plan = cleaned._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("FileScan") == 2  # one for the coordinates, one for city and state
