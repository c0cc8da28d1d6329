"""Token ids in Parquet list columns that can be read selectively.

A token table holds one row per document in ascending id order: ``doc_id``,
``first`` (ids of earlier documents in the same file), ``n_tokens`` and
``token_ids``. Ids use dictionary encoding, the three ascending or small numbers
delta encoding. Row groups and pages have a set size and carry minimum and maximum
values (Parquet's page index), so that a reader who asks for some documents skips
the other pages, and one who asks for counts never touches the ids.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporium.llm.byte_pairs import BatchEncoder, read_file
from emporium.llm.textbatches import text_slices

#: Id 0 ends each document.
END = 0
WRITE_OPTIONS = {
    "maxRecordsPerFile": "0",  # one file for each task, since ``first`` counts from the start of a task
    "compression": "zstd",
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.block.size": str(64 << 20),
    "parquet.page.size": str(1 << 20),
    "parquet.page.row.count.limit": "2000",
    **{f"parquet.enable.dictionary#{name}": "false" for name in ("doc_id", "first", "n_tokens")},
}


@cache
def _encoder(vocabulary: bytes) -> BatchEncoder:
    """One encoder for each Python worker."""
    import os

    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one worker per core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(vocabulary.decode())
    tokenizer.encode_special_tokens = True  # their names in a text are ordinary text

    def encode_all(pieces: list[bytes]) -> list[list[int]]:
        texts = [piece.decode() for piece in pieces]
        return [found.ids for found in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    return BatchEncoder(encode_all)


def write_token_table(docs: DataFrame, tokenizer_path: str, path: str,
                      id_column: str = "doc_id", text_column: str = "text") -> None:
    """Encode every whole text with a byte-level BPE ``tokenizers`` file and write the token table.

    Null texts count as empty and become the end id alone. Null ids come first, and
    rows of equal id follow each other in the order of their texts. ``path`` must
    not exist yet.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_file(docs.sparkSession, tokenizer_path))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, before = _encoder(shared.value), 0
        for batch in text_slices(batches):
            ids, ends = encoder(batch.column("text"))
            ids = np.insert(ids, ends[1:], END)
            ends = ends + np.arange(len(ends))
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(ends[:-1] + before), pa.array(np.diff(ends)),
                pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(ids.astype(np.int32))),
            ], names=["doc_id", "first", "n_tokens", "token_ids"])
            before += int(ends[-1])

    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"),
                       F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    (rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(encode, "doc_id bigint, first bigint, n_tokens bigint, token_ids array<int>")
     .write.options(**WRITE_OPTIONS).parquet(path))


def read_token_table(spark: SparkSession, path: str) -> DataFrame:
    """The token table with ``start``: the ids of all documents before this one, over all files.

    Reading ``start`` and ``n_tokens`` alone leaves the ids unread, and a filter on
    ``doc_id`` reads only the pages that can hold it.
    """
    table = spark.read.parquet(path).withColumn("_file", F.col("_metadata.file_name"))
    earlier = Window.orderBy("lowest").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each file; files hold consecutive ranges of ids.
    files = (table.groupBy("_file").agg(F.min(F.struct("doc_id", "first")).alias("lowest"),
                                        F.sum("n_tokens").alias("total"))
             .select("_file", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("_before")))
    return (table.join(F.broadcast(files), "_file")
            .withColumn("start", F.col("_before") + F.col("first")).drop("_file", "_before", "first"))


def with_checksums(tokens: DataFrame) -> DataFrame:
    """Replace ``token_ids`` by ``ids_crc32``, the CRC-32 of the ids as little-endian unsigned 32-bit integers."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("token_ids")
            ids = lists.flatten().to_numpy(zero_copy_only=False).astype("<u4")
            ends = np.append(0, np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False)))
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("start"), batch.column("n_tokens"), pa.array(sums, pa.int64())],
                names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return tokens.select("doc_id", "start", "n_tokens", "token_ids").mapInArrow(
        add, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")
