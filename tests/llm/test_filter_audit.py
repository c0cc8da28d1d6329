"""The filter audit against running every order of the filters over the documents."""

from __future__ import annotations

import re
from itertools import permutations
from math import factorial
from random import Random

from pyspark.sql import functions as F

from emporium.llm import filter_audit

SCHEMA = "doc_id long, text string, lang string, failed int"


def _fails(text: str) -> str:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    checks = {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
              "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), "D": bool(re.search(r"[#$%&*|]", text))}
    return "".join(name for name, failed in checks.items() if failed)


def _documents() -> list[tuple]:
    random = Random(5)
    texts = [None, "", "\x0b x\x1fy ", "A" * 20, "é " * 120]
    for _ in range(60):
        words = [f"w{random.randrange(random.choice([20, 5000]))}" for _ in range(random.choice([30, 150]))]
        text = " ".join(words)
        texts.append(random.choice([text, text.upper(), text + " #"]))
    rows = [(i, text, random.choice(["en", "de", "", None])) for i, text in enumerate(texts + texts[:30])]
    return rows + rows[:7] + [(None, texts[9], "en"), (None, texts[9], "en"), (3, texts[9], "de")]


def _by_running_all_orders(rows: list[tuple], marks: dict[int, tuple[int, int]]) -> dict[tuple, tuple]:
    expected, totals = {}, {}
    smallest = {}
    for doc_id, text, _ in rows:
        if doc_id is not None:
            smallest[text or ""] = min(doc_id, smallest.get(text or "", doc_id))
    failed = [_fails(text or "") + "E" * (doc_id is not None and smallest[text or ""] < doc_id) for doc_id, text, _ in rows]
    for part in {lang or "" for _, _, lang in rows}:
        mine = [(fails, marks.get(row[0], (0, 0))) for row, fails in zip(rows, failed, strict=True) if (row[2] or "") == part]
        for order in permutations("ABCDE"):
            left = mine
            for step, name in enumerate(order, 1):
                gone = [row for row in left if name in row[0]]
                left = [row for row in left if name not in row[0]]
                failing = sum(name in fails for fails, _ in mine)
                expected[part, "".join(order), step] = (
                    len(left), len(gone), failing - len(gone), sum(fails == name for fails, _ in mine),
                    sum(mark[0] for _, mark in gone), sum(mark[1] for _, mark in gone))
                totals[part, name] = totals.get((part, name), 0) + len(gone)
    return {key: (*values, totals[key[0], key[1][key[2] - 1]]) for key, values in expected.items()}


def test_every_step_of_every_order(spark):
    rows = _documents()
    docs = spark.createDataFrame([(*row, 7) for row in rows], SCHEMA)
    marks = spark.createDataFrame([(i, int(i % 3 == 0), i % 2) for i in range(60)] + [(4, 1, None)],
                                  "doc_id long, good int, toxic int")
    known = {i: (int(i % 3 == 0 or i == 4), i % 2) for i in range(60)}
    counts = filter_audit.count_failures(docs, marks, filter_audit.text_failures(F.col("text")), 16,
                                         F.coalesce("lang", F.lit("")))
    found = {(row.part, row.filter_order, row.step): (row.kept, row.removed, row.redundant, row.unique_fails,
                                                     row.good_lost, row.toxic_lost, row.shapley)
             for row in filter_audit.audit_orders(counts, "ABCDE").collect()}
    assert found == _by_running_all_orders(rows, known)


def test_empty_table_has_no_parts(spark):
    marks = spark.createDataFrame([], "doc_id long, good int")
    counts = filter_audit.count_failures(spark.createDataFrame([], SCHEMA), marks,
                                         filter_audit.text_failures(F.col("text")), 16, F.col("lang"))
    assert filter_audit.audit_orders(counts, "ABCDE").count() == 0


def test_long_text_is_counted_whole(spark):
    long = " ".join(f"w{i}" for i in range(500_000)) + " #"
    row = spark.createDataFrame([(long,)], "text string").select(filter_audit.text_failures(F.col("text"))).first()
    assert row[0] == 8


def test_paths_through_the_lattice():
    before, after = filter_audit.path_counts(4)
    assert all(before[state] == factorial(state.bit_count()) for state in range(16))
    assert all(after[state] == factorial(4 - state.bit_count()) for state in range(16))
