"""Cleans a document corpus and turns it into token ids.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame; all but the last
return the columns of ``documents``. :func:`run` applies them to a folder's documents
and writes each stage's result, so that the next one starts from files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.llm import byte_pairs, decontamination, near_duplicates, site_lines, toxicity
from emporium.llm.queries import fit_corpus_toxicity
from emporium.llm.shipping import ship_package
from emporium.session import new_work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that are more likely ordinary than toxic."""
    model = fit_corpus_toxicity(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return toxicity.score_toxicity(docs, model, score_column="_toxicity").where("_toxicity < 0.5").drop("_toxicity")


def drop_site_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take lines that a source repeats out of its documents."""
    cleaned = site_lines.drop_site_boilerplate(docs)
    return cleaned.withColumn("n_chars", F.when(F.col("lines_dropped") > 0, F.length("text").cast("long"))
                              .otherwise(F.col("n_chars"))).drop("lines_dropped")


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold benchmark items."""
    return decontamination.drop_leaks(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The byte-pair ids of each document, with checksums of the ids and of the text decoded from them."""
    return byte_pairs.encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_site_lines),
    ("near-duplicates", drop_copies),
    ("benchmark decontamination", drop_leaks),
    ("byte-pair encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` in ``data_dir`` and return the last one's rows."""
    ship_package(spark)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES:
        path = new_work_dir(spark, "corpus")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
