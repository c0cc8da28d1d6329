"""The corpus operators applied to the tables of one data folder.

Every function takes ``(spark, data_dir)``, where ``data_dir`` holds
``documents.parquet``, ``labels.parquet`` and ``benchmark.parquet``, works on whole
tables and whole texts, and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.llm import (byte_pairs, decontamination, filter_audit, language_model, near_duplicates,
                          phrase_fingerprints, quality, repeated_passages, secrets, site_lines, token_files, toxicity)
from emporium.llm.shipping import ship_package
from emporium.session import new_work_dir

#: Labelled rows that a classifier is trained on at most.
TRAINING_ROWS = 8_000


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    ship_package(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _remainder(id_column: str, divisor: int) -> Column:
    """The CRC-32 of an id's decimal text, modulo ``divisor``; a null id counts as an empty text."""
    return F.crc32(F.coalesce(F.col(id_column).cast("string"), F.lit("")).cast("binary")) % divisor


def fit_corpus_toxicity(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """Train on at most :data:`TRAINING_ROWS` labelled documents outside the held-out fifth."""
    chosen = (labels.where((_remainder("doc_id", 5) != 0) & F.col("toxic").isNotNull())
              .select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS))
    return toxicity.fit_toxicity(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"))


def site_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that its site repeats, and how many those were."""
    return site_lines.drop_site_boilerplate(_table(spark, data_dir, "documents").select("doc_id", "source", "text"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, and whether it was held out from training."""
    docs = _table(spark, data_dir, "documents")
    model = fit_corpus_toxicity(docs, _table(spark, data_dir, "labels"))
    scored = toxicity.score_toxicity(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", (_remainder("doc_id", 5) == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document holds credentials or random-looking strings."""
    found = secrets.scan_secrets(_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_assign", "n_access", "n_hex", "n_random",
                        F.sha2(F.col("base_spans").cast("binary"), 256).alias("base_sha256"), "spans")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that hold benchmark items, also with other numbers, names or units."""
    return decontamination.find_leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability of every document by a model trained on six sevenths of them."""
    return language_model.score_texts(_table(spark, data_dir, "documents"), _remainder("doc_id", 7) != 2)


def token_table_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as a token table and read back each document's place, length and checksum."""
    path = new_work_dir(spark, "tokens")
    token_files.write_token_table(_table(spark, data_dir, "documents"), _tokenizer_file("byte_bpe_50k.json"), path)
    return token_files.with_checksums(token_files.read_token_table(spark, path))


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document lies in passages of 200 bytes that occur twice, and what is left."""
    return repeated_passages.remove_repeated_passages(_table(spark, data_dir, "documents")).drop("kept")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates that every document belongs to."""
    return near_duplicates.group_near_duplicates(_table(spark, data_dir, "documents")).drop("component")


def phrase_fingerprint_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compression-like fingerprints of every document and of a half-replaced copy of it."""
    return phrase_fingerprints.fingerprint_edits(_table(spark, data_dir, "documents"))


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document to byte-pair ids and decode them again, with checksums of both."""
    found = byte_pairs.encode_texts(_table(spark, data_dir, "documents"), _tokenizer_file("byte_bpe_50k.tiktoken"))
    return found.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document, and whether it was held out from training."""
    path = new_work_dir(spark, "statistics")
    quality.add_statistics(_table(spark, data_dir, "documents").select("doc_id", "text")).drop("text").write.parquet(path)
    docs = spark.read.parquet(path)
    labels = _table(spark, data_dir, "labels").where(_remainder("doc_id", 5) != 0).select("doc_id", "quality")
    model = quality.fit_quality(docs.join(labels, "doc_id"))
    return quality.score_quality(docs, model).select(
        "doc_id", (_remainder("doc_id", 5) == 0).alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"))


def filter_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five filters remove from each language's documents, step by step in all their orders."""
    marks = _table(spark, data_dir, "labels").select("doc_id", F.col("quality").alias("good"), "toxic")
    counts = filter_audit.count_failures(
        _table(spark, data_dir, "documents"), marks, filter_audit.text_failures(F.col("text")),
        copy_bit=1 << len(filter_audit.TEXT_FILTERS), part=F.coalesce("lang", F.lit("")))
    return filter_audit.audit_orders(counts, filter_audit.TEXT_FILTERS + filter_audit.COPY_FILTER)
