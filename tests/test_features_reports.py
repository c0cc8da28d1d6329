"""Feature tables and reports on the three-order fixture, with literal expectations."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from emporium.plans import features, reports
from emporium.plans.features import PreconditionError
from tests.fixtures import cleaned_tables, raw_tables
from emporium.plans import cleaning


@pytest.fixture(scope="module")
def tables(spark):
    return cleaned_tables(spark)


@pytest.fixture(scope="module")
def built(tables):
    return features.build_feature_tables(tables)


def _by(df, key):
    return {r[key]: r for r in df.collect()}


def test_order_features_never_multiply_money(built):
    orders = _by(built["order_features"], "order_id")
    o1, o2, o3 = orders["o1"], orders["o2"], orders["o3"]
    assert o1.total_item_value == Decimal("30.00") and o1.total_freight == Decimal("2.00")
    assert o1.total_payment == Decimal("32.00")
    assert (o1.item_count, o1.payment_count, o1.product_count) == (2, 3, 1)
    assert o1.flag_zero_installments is True
    assert o1.flag_carrier_before_approval is True
    assert o1.shipping_delay_days == pytest.approx(-1.0)
    assert o1.is_late is False and o1.delivery_delay_days == 0
    assert o2.delivery_delay_days == 2 and o2.is_late is True
    assert (o2.seller_count, o2.category_count) == (2, 2)
    assert o3.item_count == 0 and o3.payment_count == 0
    assert o3.total_item_value is None and o3.total_payment is None
    assert o3.review_score is None and o3.has_comment is None and o3.is_late is None
    assert o3.flag_zero_installments is None
    assert (o3.has_items, o3.has_payments, o3.has_review) == (False, False, False)
    assert o1.purchase_month == "2020-01" and o1.purchase_day_of_week == 2
    assert o1.payment_item_difference == Decimal("0.00")


def test_customer_features_separate_unknown_from_zero(built):
    people = _by(built["customer_features"], "customer_unique_id")
    u1, u2, u3 = people["u1"], people["u2"], people["u3"]
    assert u1.order_count == 2 and u1.total_spend == Decimal("106.00")
    assert u1.average_order_value == pytest.approx(53.0) and u1.is_repeat_customer
    assert u2.order_count == 1 and u2.total_spend is None and u2.average_review_score is None
    assert u3.order_count == 0 and u3.total_spend == Decimal("0.00") and not u3.is_repeat_customer


def test_product_features_rate_once_per_order(built):
    products = _by(built["product_features"], "product_id")
    p1, p2, p3 = products["p1"], products["p2"], products["p3"]
    assert p1.revenue == Decimal("60.00") and p1.units_sold == 3 and p1.customer_count == 1
    assert p1.average_review_score == pytest.approx(3.0) and p1.review_count == 2
    assert p2.flag_missing_category_translation is True and p2.flag_zero_weight is True
    assert p2.product_weight_g is None
    assert p3.revenue == Decimal("0.00") and p3.units_sold == 0 and p3.average_review_score is None


def test_unknown_amounts_stay_null(spark):
    raw = raw_tables(spark)
    raw["order_items"] = raw["order_items"].withColumn("price", F.lit(None).cast("double"))
    raw["order_payments"] = raw["order_payments"].withColumn("payment_value",
                                                             F.lit(None).cast("double"))
    orders = features.build_order_features(cleaning.clean_tables(raw))
    totals = orders.agg(F.sum("missing_item_price_count"), F.sum("missing_payment_value_count"),
                        F.count("total_item_value"), F.count("total_payment")).first()
    assert tuple(totals) == (4, 4, 0, 0)


@pytest.mark.parametrize("label", ["orders", "customers", "order_items", "order_payments",
                                   "products"])
def test_duplicate_rows_fail_the_build(spark, label):
    tables = cleaned_tables(spark)
    tables[label] = tables[label].unionByName(tables[label].limit(1))
    with pytest.raises(PreconditionError):
        features.build_order_features(tables)


def test_orphans_and_null_persons_fail_the_build(spark):
    tables = cleaned_tables(spark)
    tables["order_items"] = tables["order_items"].withColumn(
        "product_id", F.when(F.col("order_item_id") == 2, F.lit("ghost")).otherwise(F.col("product_id")))
    with pytest.raises(PreconditionError):
        features.build_order_features(tables)
    tables = cleaned_tables(spark)
    tables["customers"] = tables["customers"].withColumn("customer_unique_id", F.lit(None).cast("string"))
    with pytest.raises(PreconditionError):
        features.build_order_features(tables)


def test_empty_children_keep_every_order_and_product(spark):
    tables = cleaned_tables(spark)
    for label in ["order_items", "order_payments", "order_reviews"]:
        tables[label] = tables[label].limit(0)
    built = features.build_feature_tables(tables)
    assert built["order_features"].count() == 3 and built["product_features"].count() == 3


def test_overview(built):
    row = reports.overview(built["order_features"]).first()
    assert row.order_count == 3 and row.known_delivery_outcomes == 2
    assert row.late_delivery_rate == pytest.approx(0.5)
    assert row.average_order_value == pytest.approx(53.0)
    assert row.repeat_customer_rate == pytest.approx(0.5)


def test_overview_of_empty_selection_is_one_row(built):
    rows = reports.overview(reports.select_orders(built["order_features"], [])).collect()
    assert len(rows) == 1 and rows[0].order_count == 0 and rows[0].late_delivery_rate is None


def test_monthly_sales_growth_and_running_revenue(built):
    rows = reports.monthly_sales(built["order_features"]).orderBy("month").collect()
    assert [r.item_revenue for r in rows] == [Decimal("30.00"), Decimal("70.00"), None]
    assert [r.running_item_revenue for r in rows] == [Decimal("30.00"), Decimal("100.00"),
                                                      Decimal("100.00")]
    assert rows[0].order_growth_rate is None
    assert [r.order_growth_rate for r in rows[1:]] == [pytest.approx(0.0), pytest.approx(0.0)]


def test_revenue_ties_out_across_reports(tables, built):
    orders = built["order_features"]
    enriched = reports.enriched_items(orders, tables["order_items"], tables["products"],
                                      tables["translation"])
    for frame in [reports.category_sales(enriched), reports.product_sales(enriched),
                  reports.seller_performance(enriched, tables["sellers"]),
                  reports.geography_performance(orders)]:
        assert frame.agg(F.sum("item_revenue")).first()[0] == Decimal("100.00")
    category = _by(reports.category_sales(enriched), "category")
    assert category["category a"].average_review_score == pytest.approx(3.0)
    assert category["category a"].reviewed_orders == 2


def test_cohorts_fill_inactive_months_with_zero(built):
    rows = reports.customer_cohorts(built["order_features"]).collect()
    january = [r.customers for r in sorted(rows, key=lambda r: r.month_offset)
               if r.cohort_month == dt.date(2020, 1, 1)]
    march = [r.month_offset for r in rows if r.cohort_month == dt.date(2020, 3, 1)]
    assert january == [1, 1, 0] and march == [0]


def test_rfm_recency_and_reference_date(spark, built):
    people = _by(reports.customer_rfm(built["order_features"]), "customer_unique_id")
    assert people["u2"].recency_days == 1 and people["u2"].monetary is None
    with pytest.raises(Exception):
        reports.customer_rfm(built["order_features"], dt.date(2019, 12, 1)).collect()


def test_select_orders_end_day_is_inclusive(spark, built):
    orders = built["order_features"].withColumn(
        "order_purchase_timestamp",
        F.when(F.col("order_id") == "o3", F.lit(dt.datetime(2020, 3, 20, 23, 59, 59)).cast("timestamp_ntz"))
        .otherwise(F.col("order_purchase_timestamp")))
    chosen = reports.select_orders(orders, None, "2020-02-01", "2020-03-20")
    assert sorted(r.order_id for r in chosen.collect()) == ["o2", "o3"]
    assert reports.select_orders(orders, ["delivered"]).count() == 2


def test_customer_order_sequence(tables):
    rows = _by(features.build_customer_order_sequence(tables), "order_id")
    assert rows["o1"].customer_order_number == 1 and rows["o2"].customer_order_number == 2
    assert rows["o2"].customer_running_payment == Decimal("106.00")


def test_results_do_not_depend_on_the_session_time_zone(spark, tables):
    def snapshot():
        orders = features.build_order_features(tables)
        monthly = reports.monthly_sales(orders)
        return (sorted(tuple(r) for r in orders.select(
                    "order_id", "order_purchase_timestamp", "delivery_duration_days",
                    "delivery_delay_days", "purchase_hour", "purchase_month").collect()),
                sorted(tuple(r) for r in monthly.collect()))

    before = snapshot()
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        after = snapshot()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after
