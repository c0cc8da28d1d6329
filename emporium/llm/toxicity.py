"""Toxicity by compression distance: which of two dictionaries shortens a text more?

One zstandard dictionary is trained on toxic text and one on ordinary text. Every
window of a text is compressed with both, and the difference of the two lengths
says how toxic the window reads. Most of any text is everyday wording, and zstandard's
trainer fills a dictionary with it whatever the class. It therefore trains the part that
both dictionaries share, so that everyday wording costs the same with either; before it
stand the words that each class uses significantly more often. A logistic curve, fitted on the training rows,
turns a text's window differences into a calibrated score between 0 and 1; the
decision threshold is 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from emporium.llm.shipping import ship_package
from emporium.llm.textbatches import joined_bytes, text_slices
from emporium.session import new_work_dir

WINDOW, STEP = 96, 72
#: Bytes of a dictionary that are typical of its class, and bytes that both share.
OWN_BYTES, COMMON_BYTES = 1024, 8192
#: Passages that each ordinary text gives to the common part at most, evenly spaced, and their length.
PASSAGES, PASSAGE = 16, 64
#: A word is typical of a class if its share of documents is this many standard errors higher there.
TYPICAL = 6.0
#: Window differences, in bytes, that count as a hit.
HITS = (3, 4)
TOP = 3


def _windows(data: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(offset, length) of every window, the last one aligned to the end of its row, and the window's row."""
    size = np.diff(rows)
    count = np.where(size > 0, np.maximum(0, -(-(size - WINDOW) // STEP)) + 1, 0)
    row = np.repeat(np.arange(len(size)), count)
    nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    start = np.minimum(nth * STEP, np.maximum(size[row] - WINDOW, 0))
    return np.stack([rows[row] + start, np.minimum(WINDOW, size[row])], axis=1), row


@dataclass
class ToxicityModel:
    """Two dictionaries and the calibration; small and of fixed size."""

    ordinary: bytes = b""
    toxic: bytes = b""
    base_rate: float = 0.0
    center: np.ndarray | None = None
    spread: np.ndarray | None = None
    weights: np.ndarray | None = None
    _compressors: list = field(default_factory=list, repr=False)

    def __getstate__(self) -> dict:
        return {**self.__dict__, "_compressors": []}

    def _lengths(self, data: bytes, windows: np.ndarray) -> list[np.ndarray]:
        if not self._compressors:
            # The smallest match length, so that short words count too.
            how = zstandard.ZstdCompressionParameters(
                window_log=15, hash_log=14, chain_log=14, search_log=3, min_match=4,
                strategy=zstandard.STRATEGY_GREEDY, write_content_size=0)
            for content in (self.ordinary, self.toxic):
                known = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
                known.precompute_compress(compression_params=how)
                self._compressors.append(zstandard.ZstdCompressor(dict_data=known, compression_params=how))
        found = []
        for compressor in self._compressors:
            packed = compressor.multi_compress_to_buffer(
                zstandard.BufferWithSegments(data, windows.astype("<u8").tobytes()), threads=1)
            found.append(np.fromiter((len(packed[i]) for i in range(len(packed))), np.int64, len(packed)))
        return found

    def features(self, texts: pa.Array) -> np.ndarray:
        """Per text: its highest window differences, hits, mean difference and number of windows."""
        data, rows = joined_bytes(texts)
        data = data.tobytes().lower()
        windows, row = _windows(data, rows)
        count = np.bincount(row, minlength=len(texts))
        if len(windows):
            ordinary, toxic = self._lengths(data, windows)
            gain = ordinary - toxic
        else:
            gain = np.zeros(0, np.int64)
        ranked = np.append(gain[np.lexsort((-gain, row))], 0)
        first = np.cumsum(count) - count
        top = [np.where(count > k, ranked[np.minimum(first + k, len(gain))], 0) for k in range(TOP)]
        hits = [np.bincount(row, gain >= least, len(texts)) for least in HITS]
        return np.stack([*top, *hits, np.bincount(row, gain, len(texts)) / np.maximum(count, 1),
                         np.log(np.maximum(count, 1))], axis=1)

    def score(self, texts: pa.Array) -> np.ndarray:
        """How likely each text is toxic, from 0 to 1."""
        if self.weights is None:
            return np.full(len(texts), self.base_rate)
        scaled = (self.features(texts) - self.center) / self.spread
        return 1 / (1 + np.exp(-np.clip(scaled @ self.weights[:-1] + self.weights[-1], -60, 60)))


def _typical_words(rows: DataFrame) -> tuple[bytes, bytes]:
    """Words that ordinary and toxic texts hold more often than the other class, most typical last.

    Each is in dozens of texts, so few of the rows' words are among them.
    """
    totals = {row.label: row["count"] for row in rows.groupBy("label").count().collect()}
    words = F.array_distinct(F.regexp_extract_all("text", F.lit(r"[a-z\P{ASCII}]+"), F.lit(0)))
    found = rows.select("label", F.explode(words).alias("word")).groupBy("word").agg(
        *(F.count_if(F.col("label") == k).alias(f"n{k}") for k in (0, 1)))
    share = (F.col("n0") + F.col("n1")) / sum(totals.values())
    error = F.sqrt(F.greatest(share * (1 - share), F.lit(1e-12)) * (1 / totals[0] + 1 / totals[1]))
    distance = (F.col("n1") / totals[1] - F.col("n0") / totals[0]) / error
    typical = found.select("word", distance.alias("distance")).where(F.abs("distance") >= TYPICAL).orderBy(
        F.abs("distance"), "word").collect()
    ordinary, toxic = ("".join(f" {row.word}" for row in typical if (row.distance > 0) == k) for k in (False, True))
    return ordinary.encode()[-OWN_BYTES:] + b" ", toxic.encode()[-OWN_BYTES:] + b" "


def _common_passages(rows: DataFrame) -> bytes:
    """The passages that zstandard's trainer picks from ordinary text; only short samples reach the Spark driver."""
    step = F.greatest(F.lit(10 * PASSAGE), F.ceil(F.length("text") / PASSAGES).cast("int"))
    found = rows.where("label = 0").select(F.transform(
        F.sequence(F.lit(1), F.greatest(F.length("text"), F.lit(1)), step),
        lambda at: F.substring("text", at, F.lit(PASSAGE))).alias("passages")).orderBy("passages").collect()
    samples = [text.encode() for row in found for text in row.passages]
    try:
        trained = zstandard.train_dictionary(COMMON_BYTES, samples).as_bytes()
    except zstandard.ZstdError:  # the trainer refuses very small samples
        return b"".join(samples)[-COMMON_BYTES:]
    return trained[-COMMON_BYTES * 7 // 8:]  # what precedes them are entropy tables


def fit_toxicity(labelled: DataFrame, text_column: str = "text", label_column: str = "toxic") -> ToxicityModel:
    """Train on labelled rows; the caller bounds their number.

    Whole texts stay on the executors. Rows with a null label are left out. If a class is
    missing, the model gives every text the share of toxic rows as its score.
    """
    spark = labelled.sparkSession
    ship_package(spark)
    path = new_work_dir(spark, "toxicity")
    labelled.where(F.col(label_column).isNotNull()).select(
        F.translate(F.coalesce(F.col(text_column), F.lit("")), ascii_uppercase, ascii_lowercase).alias("text"),
        (F.col(label_column) > 0).cast("int").alias("label")).write.parquet(path)
    rows = spark.read.parquet(path)
    different = rows.dropDuplicates()  # copies would make their own words typical
    model = ToxicityModel(base_rate=rows.agg(F.avg("label")).first()[0] or 0.0)
    if model.base_rate in (0.0, 1.0):
        return model
    common = _common_passages(different)
    model.ordinary, model.toxic = (own.rjust(OWN_BYTES + 1) + common for own in _typical_words(different))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            found = model.features(batch.column("text"))
            nested = pa.ListArray.from_arrays(np.arange(len(found) + 1, dtype=np.int32) * found.shape[1], found.ravel())
            yield pa.RecordBatch.from_arrays([batch.column("label"), nested], names=["label", "features"])

    measured = rows.mapInArrow(measure, "label int, features array<double>").toArrow().combine_chunks()
    toxic = measured.column("label").to_numpy()
    features = measured.column("features").combine_chunks().flatten().to_numpy().reshape(len(toxic), -1)
    model.center, model.spread = features.mean(axis=0), features.std(axis=0) + 1e-9
    inputs = np.c_[(features - model.center) / model.spread, np.ones(len(features))]
    weights = np.zeros(inputs.shape[1])
    for _ in range(30):  # Newton steps of ridge-regularised logistic regression
        chance = 1 / (1 + np.exp(-np.clip(inputs @ weights, -60, 60)))
        curve = (inputs * (chance * (1 - chance) + 1e-6)[:, None]).T @ inputs + np.eye(len(weights))
        weights = weights + np.linalg.solve(curve, inputs.T @ (toxic - chance) - weights)
    model.weights = weights
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_column: str = "text",
                   score_column: str = "score") -> DataFrame:
    """Add each whole text's toxicity to the rows; null texts count as empty.

    All columns are kept; an existing column named ``score_column`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.drop(score_column)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, text_column):
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(shared.value.score(batch.column(text_column)))],
                names=[*batch.schema.names, score_column])

    return docs.mapInArrow(score, StructType([*docs.schema.fields, StructField(score_column, DoubleType())]))
