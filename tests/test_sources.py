"""Verified snapshots, CSV ingest failures and file fingerprints."""

from __future__ import annotations

import csv
import datetime as dt
import hashlib
import os
from decimal import Decimal
from random import Random

import pytest

from emporium.sources.csv_ingest import column_manifest, load_csv_tables
from emporium.sources.fingerprint import file_manifest
from emporium.sources.snapshot import write_verified_parquet
from emporium.sources.tables import MissingInputError


def test_verified_round_trip_keeps_text_zips_nulls_and_repeats(spark, workdir):
    rows = [("00123", dt.datetime(2020, 1, 1), True, Decimal("10.50")),
            ("04567", None, False, None),
            ("04567", None, False, None)]
    frame = spark.createDataFrame(rows, "zip string, at timestamp_ntz, flag boolean, "
                                        "amount decimal(18,2)")
    for exact in (False, True):
        path = os.path.join(workdir, f"snap_{exact}")
        written = write_verified_parquet(frame, path, exact=exact)
        got = sorted(written.collect(), key=lambda r: (r.zip, r.at is None))
        assert [tuple(r) for r in got] == sorted(rows, key=lambda r: (r[0], r[1] is None))
        with pytest.raises(FileExistsError):
            write_verified_parquet(frame, path)


def _write(folder, name, text):
    with open(os.path.join(folder, name), "w", encoding="utf-8") as handle:
        handle.write(text)


def test_csv_ingest_reads_text_and_null_tokens(spark, workdir):
    _write(workdir, "zips.csv", 'zip,city\n00123,"Sao ""Paulo"""\n04567,NA\n')
    tables = load_csv_tables(spark, workdir, ["zips"])
    rows = sorted(tables["zips"].collect())
    assert rows[0].zip == "00123" and rows[0].city == 'Sao "Paulo"'
    assert rows[1].city is None


def test_csv_ingest_names_every_problem(spark, workdir):
    # Made-up files: one good, one empty and one deliberately malformed.
    _write(workdir, "good.csv", "a,b\n1,2\n")
    _write(workdir, "empty.csv", "")
    _write(workdir, "broken.csv", 'a,b\n1,"unterminated\n')
    with pytest.raises(MissingInputError) as failure:
        load_csv_tables(spark, workdir, ["good", "absent"])
    message = str(failure.value)
    assert "empty" in message and "absent" in message and "broken" in message


def test_csv_records_are_found_from_the_middle_of_a_file(spark, workdir):
    random = Random(8)
    # Made-up fields of quotes, commas and line breaks, often longer than a block of the file.
    fields = ["".join(random.choice(['"', ",", "\n", "\r", "\r\n", " ", "é", "x", "\\"]) for _ in range(
        random.choice([1, 5, 9, 3000]))) for _ in range(400)]
    rows = [(str(i), fields[2 * i], fields[2 * i + 1]) for i in range(200)]
    os.makedirs(os.path.join(workdir, "notes.csv"))
    for part, order in (("a.csv", [0, 1, 2]), ("b.csv", [2, 0, 1])):
        with open(os.path.join(workdir, "notes.csv", part), "w", encoding="utf-8", newline="") as handle:
            writer = csv.writer(handle, lineterminator="\r\n" if part == "a.csv" else "\n")
            writer.writerow([("id", "first", "second")[i] for i in order])
            writer.writerows([row[i] for i in order] for row in rows[:100 if part == "a.csv" else 200])
    blocks = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "30000")
    try:
        notes = load_csv_tables(spark, workdir, ["notes"], {"notes": spark.createDataFrame([], "id long").schema})["notes"]
        assert notes.dtypes == [("id", "bigint"), ("first", "string"), ("second", "string")]
        found = sorted((str(row.id), row.first, row.second) for row in notes.select(
            "id", "first", "second").toPandas().itertuples())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", blocks)
    assert found == sorted(rows + rows[:100])


def test_csv_ingest_names_wrong_fields_types_and_encodings(spark, workdir):
    # Made-up files, each deliberately broken in its own way.
    _write(workdir, "fields.csv", "a,b\n1,2\n1,2,3\n")
    _write(workdir, "types.csv", "a\nx\n")
    with open(os.path.join(workdir, "latin.csv"), "wb") as handle:
        handle.write("a\né\n".encode("latin-1"))
    with pytest.raises(MissingInputError, match="fields: unreadable.*latin: unreadable.*types: unreadable"):
        load_csv_tables(spark, workdir, [], {"types": spark.createDataFrame([], "a long").schema})
    with pytest.raises(MissingInputError, match="does not exist"):
        load_csv_tables(spark, os.path.join(workdir, "nowhere"), [])
    os.makedirs(os.path.join(workdir, "bare"))
    with pytest.raises(MissingInputError, match="no CSV files"):
        load_csv_tables(spark, os.path.join(workdir, "bare"), [])


def test_column_manifest_counts_what_arrived(spark):
    table = spark.createDataFrame([("é b", 1.5), ("é b", -0.0), (None, 0.0)], "t string, n double")
    assert [tuple(row) for row in column_manifest({"x": table, "none": table.limit(0)}).sort("table", "column").collect()] == [
        ("none", "n", 0, 0, 0, None), ("none", "t", 0, 0, 0, 0), ("x", "n", 3, 0, 2, None), ("x", "t", 3, 1, 1, 6)]


def test_fingerprint_matches_hashlib(spark, workdir):
    data = os.path.join(workdir, "in")
    os.makedirs(data)
    for name, payload in [("a.parquet", b"first file"), ("b.parquet", b"second" * 1000)]:
        with open(os.path.join(data, name), "wb") as handle:
            handle.write(payload)
    manifest = {r.file: r for r in file_manifest(
        spark, data, [os.path.join(data, "a.parquet"), os.path.join(data, "b.parquet")]).collect()}
    assert manifest["a.parquet"].sha256 == hashlib.sha256(b"first file").hexdigest()
    assert manifest["b.parquet"].bytes == 6000
