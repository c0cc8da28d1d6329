"""The corpus operators on small tables with odd rows: nulls, repeats, empty texts, clashing column names."""

from __future__ import annotations

import hashlib
import os
from collections import Counter
from random import Random
from string import ascii_lowercase, ascii_uppercase, digits

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from emporium.llm import (byte_pairs, decontamination, language_model, near_duplicates, phrase_fingerprints,
                          repeated_passages, secrets, site_lines, token_files, toxicity)

SCHEMA = "doc_id long, text string, source string, score double, key string, id int"
# Made-up words, varied enough that unrelated texts share no run of five.
LONG = " ".join(f"word{i * i % 997} of{i}" for i in range(90))
OTHER = " ".join(f"term{i * 7 % 991} in{i}" for i in range(90))
TEXTS = [(1, LONG), (2, LONG), (3, LONG + " tail"), (4, OTHER), (4, OTHER), (5, None), (6, ""), (None, "short text"),
         (7, "one two"), (8, OTHER.replace("in40", "changed")), (9, "päss 日本 " * 3)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, text, "site", 0.5, "k", 1) for i, text in TEXTS], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_byte_pairs_round_trip(docs, empty):
    rows = byte_pairs.encode_texts(docs, _tokenizer("byte_bpe_50k.tiktoken")).collect()
    expected = Counter((i, hashlib.sha256((text or "").encode()).hexdigest()) for i, text in TEXTS)
    assert Counter((row.doc_id, row.decoded_sha256) for row in rows) == expected
    assert byte_pairs.encode_texts(empty, _tokenizer("byte_bpe_50k.tiktoken")).count() == 0


def test_token_table_starts_follow_each_other(spark, docs, workdir):
    token_files.write_token_table(docs, _tokenizer("byte_bpe_50k.json"), f"{workdir}/tokens")
    rows = token_files.read_token_table(spark, f"{workdir}/tokens").orderBy("start").collect()
    at = 0
    for row in rows:
        assert row.start == at and row.token_ids[-1] == token_files.END and len(row.token_ids) == row.n_tokens
        at += row.n_tokens
    assert [row.doc_id for row in rows] == [None, 1, 2, 3, 4, 4, 5, 6, 7, 8, 9]


def test_token_table_starts_hold_when_the_session_limits_file_sizes(spark, docs, workdir):
    spark.conf.set("spark.sql.files.maxRecordsPerFile", "2")
    try:
        token_files.write_token_table(docs, _tokenizer("byte_bpe_50k.json"), f"{workdir}/tokens")
    finally:
        spark.conf.unset("spark.sql.files.maxRecordsPerFile")
    rows = token_files.read_token_table(spark, f"{workdir}/tokens").orderBy("start").collect()
    assert [row.start for row in rows] == [sum(row.n_tokens for row in rows[:i]) for i in range(len(rows))]


def test_phrase_fingerprints_follow_descending_ids(docs, empty):
    rows = {row.doc_id: row for row in phrase_fingerprints.fingerprint_edits(docs).collect()}
    assert rows[1].fingerprint == rows[2].fingerprint and rows[2].near_next == 1.0
    edited = LONG[:len(LONG) - len(LONG) // 2] + "short text"[:len(LONG) // 2]
    assert rows[1].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    wrapped = "short text"[:5] + TEXTS[-1][1][:5]
    assert rows[None].edited_sha256 == hashlib.sha256(wrapped.encode()).hexdigest()
    assert phrase_fingerprints.fingerprint_edits(empty).count() == 0


def test_near_duplicates_are_grouped(docs, empty):
    rows = near_duplicates.group_near_duplicates(docs).collect()
    groups = {(row.doc_id, row.group_id) for row in rows}
    assert len(rows) == len(TEXTS)
    assert {(1, 1), (2, 1), (3, 1), (4, 4), (8, 4), (5, 5), (6, 5), (7, 7), (None, None), (9, 9)} == groups
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(str(row.doc_id) for row in kept.collect()) == ["1", "4", "5", "7", "9", "None"]
    assert near_duplicates.drop_near_duplicates(empty).count() == 0


def test_repeated_passages_equal_brute_force(docs, empty):
    size = repeated_passages.PASSAGE
    texts = [(text or "").encode() for _, text in TEXTS]
    counts = Counter(text[i:i + size] for text in texts for i in range(len(text) - size + 1))
    expected = Counter()
    for (key, _), text in zip(TEXTS, texts, strict=True):
        covered = {j for i in range(len(text) - size + 1) if counts[text[i:i + size]] > 1 for j in range(i, i + size)}
        expected[key, bytes(b for i, b in enumerate(text) if i not in covered)] += 1
    found = repeated_passages.remove_repeated_passages(docs).collect()
    assert Counter((row.doc_id, bytes(row.kept)) for row in found) == expected
    assert repeated_passages.remove_repeated_passages(empty).count() == 0


def test_frequent_passages_do_not_meet_in_one_comparison(spark, monkeypatch):
    many, compare = repeated_passages.MANY, repeated_passages._compare

    def compare_few(batches):
        batches = list(batches)
        met = Counter(key for batch in batches for key in batch.column(0).to_pylist())
        assert max(met.values(), default=0) <= many
        yield from compare(iter(batches))

    monkeypatch.setattr(repeated_passages, "_compare", compare_few)
    shared = "".join(hashlib.sha256(str(i).encode()).hexdigest() for i in range(7))[:400]
    own = [hashlib.sha512(f"text {i}".encode()).hexdigest() for i in range(many + 500)]
    texts = [f"{x}<{shared}>{x[::-1]}" for x in own]
    starts = range(len(texts[0]) - repeated_passages.PASSAGE + 1)
    counts = Counter(hash(text[i:i + repeated_passages.PASSAGE]) for text in texts for i in starts)
    found = repeated_passages.remove_repeated_passages(spark.createDataFrame(enumerate(texts), "doc_id long, text string"))
    rows = {row.doc_id: bytes(row.kept).decode() for row in found.collect()}
    for i, text in enumerate(texts):
        repeated = [at for at in starts if counts[hash(text[at:at + repeated_passages.PASSAGE])] > 1]
        assert rows[i] == text[:repeated[0]] + text[repeated[-1] + repeated_passages.PASSAGE:]


def test_secrets_are_found_by_form_and_by_randomness(spark, empty):
    # Made-up credentials.
    key = "q7Zr1XbT9kLw3VmPz8Ns5YcHd2GfJ6RaUe0KtQxWi4oB+ESvM/lCgnyDhFupAj"
    texts = [(1, f'é Password = "abcd1234" {"0123456789abcdef" * 2} AKIAABCDEFGHIJKL'), (2, f"see {key} there"),
             (3, "z" * 60 + " thehouseandthegardenofthehouse"), (4, "token:secret:abcdefghijk"), (None, None)]
    rows = {row.doc_id: row for row in secrets.scan_secrets(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    assert rows[1].base_spans == "assign:2:22,hex:24:56,access:57:73"
    assert rows[2].spans == f"random:4:{4 + len(key)}"
    assert rows[3].spans == rows[4].spans == rows[None].spans == ""
    assert secrets.scan_secrets(empty).count() == 0


def test_benchmark_items_are_found_with_other_parameters(spark, docs, empty):
    items = spark.createDataFrame([
        (1, "A train leaves the old station at 40 km per hour and meets Alice after it has gone 40 km in all today"),
        (2, "too short"), (3, None)], "item_id long, text string")
    text = "Intro words here. A train leaves the old station at {} km per hour and meets {} after it has gone {} km in all today"
    texts = spark.createDataFrame([(1, text.format(55, "Bob", 55)), (2, text.format(55, "Bob", 70)), (3, LONG), (4, None)],
                                  "doc_id long, text string")
    rows = decontamination.find_leaks(texts, items).orderBy("doc_id").collect()
    assert [(row.doc_id, row.item_id, row.changed_slots) for row in rows] == [(1, 1, 2), (2, 1, 3)]
    assert rows[0].share == 1.0 > rows[1].share  # one value became two others
    assert decontamination.find_leaks(empty, items).count() == 0


def test_new_names_at_the_start_and_equal_values_that_part_hide_no_item(spark):
    items = spark.createDataFrame([
        (1, "Natalia sold clips to 48 friends in April and then she sold half as many clips in May"),
        (2, "A shop packs 12 red pens and 12 blue pens into every box that it sends out")], "item_id long, text string")
    texts = [(1, "Maria sold clips to 36 friends in June and then she sold half as many clips in July"),
             (2, "Note. A shop packs 14 red pens and 17 blue pens into every box that it sends out"),
             (3, "A shop sold 12 red boxes in May and then she packs half of the pens into April")]
    docs = spark.createDataFrame([(*text, 1, 2) for text in texts], "doc_id long, text string, leaked int, _leaked int")
    assert sorted((row.doc_id, row.item_id) for row in decontamination.find_leaks(docs, items).collect()) == [(1, 1), (2, 2)]
    assert [row.doc_id for row in decontamination.drop_leaks(docs, items).collect()] == [3]


def test_near_duplicates_keep_columns_of_any_name(spark):
    docs = spark.createDataFrame([(i, LONG, 3, "k", 1) for i in (2, 1)], "doc_id long, text string, _id int, key string, row int")
    assert [tuple(row) for row in near_duplicates.drop_near_duplicates(docs).collect()] == [(1, LONG, 3, "k", 1)]


def test_random_keys_of_smaller_alphabets_and_short_ones_are_found(spark):
    # Made-up keys.
    draw = Random(5)
    keys = ["".join(draw.choices(letters + digits, k=64)) for letters in (ascii_lowercase, ascii_uppercase) for _ in range(20)]
    short = "k3VxQ8mTz1RbY6nWf0Hd"
    texts = [(i, f"see {key} there") for i, key in enumerate([*keys, short])]
    rows = {row.doc_id: row.n_random for row in secrets.scan_secrets(
        spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    assert rows.pop(len(keys)) == 1 and sum(rows.values()) >= 38


def test_copies_of_benchmark_items_are_found_whatever_else_repeats(spark):
    items = spark.createDataFrame([
        (1, "The baker sold 12 loaves of bread to the people in town and later he sold 15 loaves of bread to the people in town"),
        (2, "we wait 10 minutes Monday and then see Carol walk 30 steps before we see Carol walk 30 steps once more")],
        "item_id long, text string")
    exact = {row.item_id: row.text for row in items.collect()}
    variant = "At first he sold 77 loaves of bread to the people in town. "
    texts = spark.createDataFrame([(1, exact[1]), (2, variant + exact[1]), (3, exact[2])], "doc_id long, text string")
    rows = decontamination.find_leaks(texts, items).collect()
    assert sorted((row.doc_id, row.item_id, row.share, row.changed_slots) for row in rows) == [
        (1, 1, 1.0, 0), (2, 1, 1.0, 0), (3, 2, 1.0, 0)]


def test_short_and_long_and_numeric_benchmark_items_are_found(spark):
    long_item = " ".join(f"{a}{b}" for a in "bcdfghjklmnpqrst" for b in ("ada", "ebe", "ico", "odo", "ufu", "aga", "ehe", "iki",
                                                                        "olo", "umu", "ana", "epe", "iri", "oso", "utu"))
    items = spark.createDataFrame([(1, "what colour has the evening sky"), (2, "1 2 3 4 5 6 7 8 9 10"), (3, long_item),
                                   (4, "seven quiet rivers run below the old bridge")], "item_id long, text string")
    passage = " ".join(long_item.split()[100:150])
    texts = [(1, "so what colour has the evening sky now"), (2, "count 1 2 3 4 5 6 7 8 9 10 and stop"),
             (3, "count 9 8 7 6 5 4 3 2 1 0 and stop"), (4, f"here {passage} ends"),
             *((10 + i, "and " * i + "seven quiet rivers run below the old bridge") for i in range(3))]
    rows = decontamination.find_leaks(spark.createDataFrame(texts, "doc_id long, text string"), items).collect()
    assert sorted((row.doc_id, row.item_id) for row in rows) == [(1, 1), (2, 2), (4, 3), (10, 4), (11, 4), (12, 4)]


def test_only_texts_with_benchmark_items_are_dropped(spark, workdir):
    item = "seven quiet rivers run below the old stone bridge"
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{workdir}/benchmark.parquet")
    texts = spark.createDataFrame([(None, item), (None, "clean"), (1, item), (1, "clean too"), (2, None)],
                                  "doc_id long, text string")
    kept = corpus_pipeline.drop_leaks(spark, texts, workdir).collect()
    assert {(row.doc_id, row.text) for row in kept} == {(None, "clean"), (1, "clean too"), (2, None)}


def test_lines_go_only_where_their_site_repeats_them(spark, empty):
    rows = [(i, "a", f"Menu\nown line {i}\n") for i in range(6)] + [(i + 10, "b", f"text {i}") for i in range(5)]
    rows += [(20, "b", "Menu\nrare there"), (21, None, None), (22, "a", " Menu ")]
    cleaned = {row.doc_id: row for row in site_lines.drop_site_boilerplate(
        spark.createDataFrame(rows, "doc_id long, source string, text string"), share=0.5).collect()}
    assert cleaned[0].text == "own line 0\n" and cleaned[22].text == "" and cleaned[20].text == "Menu\nrare there"
    assert cleaned[21].text is None and sum(row.lines_dropped for row in cleaned.values()) == 7
    assert site_lines.drop_site_boilerplate(empty).count() == 0


def test_small_sites_lose_their_menus_but_not_their_copied_pages(spark):
    rows = [(1, "a", "Menu\none"), (2, "a", "Menu\ntwo"), (3, "b", "copied page"), (4, "b", "copied page"), (5, "b", "other"),
            *((10 + i, "c", f"line {i // 2 if i < 2 else i}\npage {i}") for i in range(60))]
    cleaned = {row.doc_id: row.text for row in site_lines.drop_site_boilerplate(
        spark.createDataFrame(rows, "doc_id long, source string, text string")).collect()}
    assert (cleaned[1], cleaned[2]) == ("one", "two")
    assert all(cleaned[i] == text for i, site, text in rows if site != "a")


def test_language_model_counts_and_sums_to_one(docs, empty):
    rows = language_model.score_texts(docs, F.col("doc_id") < 5).collect()
    trained = Counter(word for i, text in TEXTS if i and i < 5 for word in [*text.lower().split(), None])
    for row in rows:
        if row.doc_id == 7:
            assert row.held_out and row.n_tokens == 3 and row.n_known == 1 and row.train_tokens == trained.total()
    counts = language_model.np.ones(language_model.CLASSES + 2)
    model = language_model.Model.start(counts / counts.sum())
    model.normalise()
    every = language_model.np.arange(len(counts))
    total = language_model.np.exp(model.log_probability(every * 0 + 3, every * 0 + 9, every)).sum()
    assert total == pytest.approx(1, abs=1e-3)
    assert language_model.score_texts(empty, F.lit(True)).count() == 0


def test_toxicity_is_learned_from_labels(spark, data_root, empty):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    rows = docs.join(spark.read.parquet(f"{data_root}/sf0.1/labels.parquet"), "doc_id")
    model = toxicity.fit_toxicity(rows.where("doc_id % 4 > 0"))
    held = toxicity.score_toxicity(rows.where("doc_id % 4 = 0"), model).select("toxic", "score").collect()
    toxic, ordinary = ([row.score for row in held if row.toxic == label] for label in (1, 0))
    ordered = sum(a > b for a in toxic for b in ordinary) / (len(toxic) * len(ordinary))
    assert ordered > 0.85
    unlabelled = toxicity.fit_toxicity(empty.withColumn("toxic", F.lit(0)))
    assert toxicity.score_toxicity(empty, unlabelled).count() == 0
