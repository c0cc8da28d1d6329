"""Spans of the secret scan against Python's own regular expressions, and a text full of matches."""

from __future__ import annotations

import random
import re
import time

from pyspark.sql import functions as F

from emporium.llm import secrets


def _expected(text: str) -> str:
    """Credential spans by start, then kind."""
    found = [(m.start(), 0, m.end()) for m in re.finditer(secrets.ASSIGN, text) if len(m[1]) >= secrets.ASSIGN_VALUE]
    found += [(m.start(), 1, m.end()) for m in re.finditer(secrets.ACCESS, text)]
    found += [(m.start(), 2, m.end()) for m in re.finditer(secrets.HEX, text)]
    return ",".join(f"{secrets.KINDS[kind]}:{start}:{end}" for start, kind, end in sorted(found))


def test_credential_spans_equal_those_of_a_plain_search(spark):
    # Made-up credentials, glued together in any order.
    draw = random.Random(3)
    parts = ["token=", "Password: '", "api_key", "=", "AKIA", "ABCDEFGH1234", "0123456789abcdef", "deadbeef" * 4, " ", "\n",
             "é", "😀", "secretsecret:", ".", "'"]
    texts = ["".join(draw.choices(parts, k=draw.randrange(40))) for _ in range(300)]
    rows = secrets.scan_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {row.doc_id: row.base_spans for row in rows} == {i: _expected(text) for i, text in enumerate(texts)}


def test_overlaps_equal_those_of_all_pairs(spark):
    draw = random.Random(4)
    cases = []
    for _ in range(200):
        cuts = sorted(draw.sample(range(60), 2 * draw.randrange(6)))
        spans = [(a, b, "x") for a, b in zip(cuts[::2], cuts[1::2])]
        others = [(a, a + draw.randrange(1, 20)) for a in draw.choices(range(60), k=draw.randrange(4))]
        cases.append((spans, others))
    frame = spark.createDataFrame(cases, "spans array<struct<start:int,end:int,text:string>>, others array<struct<start:int,end:int>>")
    for row in frame.select("*", secrets.without_overlaps(F.col("spans"), F.col("others")).alias("free")).collect():
        assert row.free == [x for x in row.spans if not any(x.start < y.end and y.start < x.end for y in row.others)]


def test_a_long_text_full_of_matches_takes_seconds(spark):
    draw = random.Random(6)
    text = " ".join(f"{draw.getrandbits(128):032x}" for _ in range(60_000))  # two million made-up characters
    started = time.monotonic()
    row = secrets.scan_secrets(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert row.n_hex == 60_000 and row.base_spans.endswith(f"hex:{33 * 59_999}:{33 * 60_000 - 1}")
    assert time.monotonic() - started < 60
