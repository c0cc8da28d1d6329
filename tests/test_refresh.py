"""The gated refresh end to end on the fixture tables written as raw Parquet files."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from emporium.operators.quality import QualityGateError
from emporium.plans import cleaning, gated_refresh, refresh
from emporium.schemas import RAW_TABLES
from emporium.sources.fingerprint import SourceChangedError
from emporium.sources.records import read_record, record_names, write_record
from tests.fixtures import raw_tables


def _write_raw(spark, folder, tables):
    for label, frame in tables.items():
        frame.write.parquet(os.path.join(folder, f"{RAW_TABLES[label]}.parquet"))


def test_refresh_publishes_once_and_a_failed_gate_publishes_nothing(spark, workdir):
    good = os.path.join(workdir, "good")
    _write_raw(spark, good, raw_tables(spark))
    root = os.path.join(workdir, "out")
    stages = {r.stage: r for r in gated_refresh.gated_refresh(spark, good, root, "run1").collect()}
    assert {name: stage.tables for name, stage in stages.items() if stage.tables} == {
        "ingest": 9, "clean": 9, "transform": 3, "load_database": 16, "analytics": 10}
    snapshot = gated_refresh.open_snapshot(spark, root)
    assert len(snapshot) == 38
    for key in (("features", "orders"), ("database", "orders"), ("warehouse", "fact_orders")):
        assert snapshot[key].count() == 3
    before = gated_refresh.current_tables(spark, root).collect()
    assert {(r.run_id, r.attempt) for r in before} == {("run1", 1)}
    again = gated_refresh.gated_refresh(spark, good, root, "run1").collect()
    assert {r.stage: r for r in again} == stages
    assert record_names(spark, f"{root}/snapshots") == ["00000001-run1"]

    # Made-up source with one order line twice.
    broken_tables = raw_tables(spark)
    broken_tables["order_items"] = broken_tables["order_items"].unionByName(
        broken_tables["order_items"].limit(1))
    broken = os.path.join(workdir, "broken")
    _write_raw(spark, broken, broken_tables)
    with pytest.raises(QualityGateError):
        gated_refresh.gated_refresh(spark, broken, root, "run2")
    findings = spark.read.parquet(f"{root}/runs/run2/validate_raw-1")
    assert findings.where("severity = 'error'").count() > 0
    assert gated_refresh.current_tables(spark, root).collect() == before
    assert gated_refresh.open_snapshot(spark, root)["database", "order_items"].count() == 4


def test_failed_refresh_continues_unless_sources_or_settings_changed(spark, workdir, monkeypatch):
    source = os.path.join(workdir, "retried")
    _write_raw(spark, source, raw_tables(spark))
    root = os.path.join(workdir, "retried-out")

    def fail(*_):
        raise OSError("made-up failure for the test")

    with monkeypatch.context() as broken:
        broken.setitem(gated_refresh.STAGES, "clean", fail)
        with pytest.raises(OSError, match="made-up"):
            gated_refresh.gated_refresh(spark, source, root, "run")
    with monkeypatch.context() as broken:
        broken.setitem(gated_refresh.STAGES, "ingest", fail)  # finished by the first attempt
        done = gated_refresh.gated_refresh(spark, source, root, "run", stop_before="transform").collect()
    assert [(r.stage, r.attempt) for r in done] == [
        ("ingest", 1), ("validate_raw", 1), ("clean", 2), ("validate_clean", 2)]
    assert gated_refresh.current_tables(spark, root).count() == 0
    with pytest.raises(gated_refresh.RunSettingsError):
        gated_refresh.gated_refresh(spark, source, root, "run", statuses=["delivered"])
    raw_tables(spark)["customers"].limit(1).write.mode("append").parquet(
        os.path.join(source, f"{RAW_TABLES['customers']}.parquet"))
    with pytest.raises(SourceChangedError):
        gated_refresh.gated_refresh(spark, source, root, "run")


def test_a_record_is_written_once(spark, workdir):
    write_record(spark, f"{workdir}/records/a", {"n": 1})
    with pytest.raises(FileExistsError):
        write_record(spark, f"{workdir}/records/a", {"n": 2})
    assert read_record(spark, f"{workdir}/records/a") == {"n": 1}
    assert record_names(spark, f"{workdir}/records") == ["a"] and read_record(spark, f"{workdir}/b") is None


def test_database_load_refuses_populated_targets(spark, workdir):
    cleaned = cleaning.clean_tables(raw_tables(spark))
    rows = {r.table: r.rows for r in refresh.database_load(spark, cleaned, "fixture_load").collect()}
    assert rows["orders"] == 3 and rows["order_items"] == 4
    with pytest.raises(refresh.LoadRefusedError):
        refresh.database_load(spark, cleaned, "fixture_load")
    replaced = refresh.database_load(spark, cleaned, "fixture_load", replace=True)
    assert replaced.where(F.col("table") == "orders").first().rows == 3
