"""Text quality from document statistics, with a Gaussian kernel that random Fourier features approximate.

Each text is reduced to a few statistics: its length, kinds of characters, and how often
words and lines repeat. Random cosine features of them stand in for a Gaussian kernel, so
that kernel ridge regression needs no pairs of documents. Every partition adds up its own
part of the normal equations; the sums have a fixed size however many rows are labelled.
An isotonic curve, fitted on scores that each half of the rows gets from the other half's
model, turns scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from emporium.llm.shipping import ship_package
from emporium.llm.textbatches import joined_bytes, lower_case, range_hashes, text_slices, words

STATISTICS = ("log_bytes", "log_words", "word_length", "line_length", "upper", "digits", "symbols", "stops", "other",
              "blank", "distinct_words", "top_word", "same_as_previous", "distinct_lines")
#: Cosine features; the normal equations have this many rows and columns.
FEATURES = 256
#: Width of the kernel, in standard deviations of the statistics.
KERNEL_WIDTH = 4.0
#: Ridge penalty as a share of the training rows.
RIDGE = 1e-5
#: Steps that scores are counted in before the isotonic curve is fitted.
SCORE_STEPS = 1000


def _byte_kinds() -> np.ndarray:
    """For each byte value: upper case, digit, symbol, end of a sentence, not ASCII, blank."""
    kinds = np.zeros((6, 256))
    for kind, values in enumerate((range(0x41, 0x5B), range(0x30, 0x3A), b"#$%&*|<>{}[]^~=_@+\\/", b".!?",
                                   range(0x80, 0x100), b" \t\n\v\f\r")):
        kinds[kind, list(values)] = 1
    return kinds


def _repeats(row: np.ndarray, values: np.ndarray, rows: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per row: how many values it has, how many differ, and how often its most frequent one occurs."""
    total = np.bincount(row, minlength=rows)
    top = np.zeros(rows, np.int64)
    if not len(values):
        return total, total, top
    order = np.lexsort((values, row))
    row, values = row[order], values[order]
    first = np.flatnonzero(np.append(True, (row[1:] != row[:-1]) | (values[1:] != values[:-1])))
    np.maximum.at(top, row[first], np.diff(np.append(first, len(row))))
    return total, np.bincount(row[first], minlength=rows), top


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row of :data:`STATISTICS` for each text; null counts as empty."""
    data, rows = joined_bytes(texts)
    count, size = len(texts), np.diff(rows)
    row = np.repeat(np.arange(count), size)
    bytes_of = np.bincount(row * 256 + data, minlength=count * 256).reshape(count, 256)
    shares = (bytes_of @ _byte_kinds().T) / np.maximum(size, 1)[:, None]

    letters, starts, first = words(lower_case(data), rows)
    hashes, word_row = range_hashes(letters, starts), np.repeat(np.arange(count), np.diff(first))
    total, distinct, top = _repeats(word_row, hashes, count)
    same = np.zeros(len(hashes), bool)
    same[1:] = (hashes[1:] == hashes[:-1]) & (word_row[1:] == word_row[:-1])

    breaks = np.union1d(np.flatnonzero(data == 0x0A) + 1, rows)
    line_row = np.searchsorted(rows, breaks[:-1], side="right") - 1
    lines, distinct_lines, _ = _repeats(line_row, range_hashes(data, breaks), count)

    some = np.maximum(total, 1)
    return np.column_stack([
        np.log1p(size), np.log1p(total), np.log1p(np.bincount(word_row, np.diff(starts), count) / some),
        np.log1p(size / np.maximum(lines, 1)), shares, distinct / some, top / some,
        np.bincount(word_row, same, count) / some, distinct_lines / np.maximum(lines, 1)])


def add_statistics(docs: DataFrame, text_column: str = "text", column: str = "statistics") -> DataFrame:
    """Add the :data:`STATISTICS` of each whole text as an array column, in place of an existing one of that name."""
    ship_package(docs.sparkSession)
    docs = docs.select(*(name for name in docs.columns if name != column))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, text_column):
            found = text_statistics(batch.column(text_column))
            nested = pa.ListArray.from_arrays(np.arange(len(found) + 1, dtype=np.int32) * found.shape[1], found.ravel())
            yield pa.RecordBatch.from_arrays([*batch.columns, nested], names=[*batch.schema.names, column])

    return docs.mapInArrow(describe, StructType([*docs.schema.fields, StructField(column, ArrayType(DoubleType()))]))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), len(STATISTICS))


@dataclass
class QualityModel:
    """Weights of the cosine features and the points of the isotonic curve; of fixed size."""

    base_rate: float = 0.0
    center: np.ndarray | None = None
    spread: np.ndarray | None = None
    weights: np.ndarray | None = None
    scores: np.ndarray | None = None
    chances: np.ndarray | None = None

    def features(self, statistics: np.ndarray) -> np.ndarray:
        """Cosine features whose inner products approximate the kernel, and a constant."""
        random = np.random.Generator(np.random.PCG64(11))
        directions = random.standard_normal((statistics.shape[1], FEATURES - 1)) / KERNEL_WIDTH
        shifts = random.uniform(0, 2 * np.pi, FEATURES - 1)
        scaled = np.clip((statistics - self.center) / self.spread, -10, 10)
        return np.c_[np.cos(scaled @ directions + shifts) * np.sqrt(2 / FEATURES), np.ones(len(scaled))]

    def score(self, statistics: np.ndarray) -> np.ndarray:
        """How likely each text has label 1."""
        if self.weights is None:
            return np.full(len(statistics), self.base_rate)
        return np.interp(self.features(statistics) @ self.weights, self.scores, self.chances)


def _equation_sums(rows: DataFrame, model: QualityModel) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """For both halves of the rows, the matrix and the right side of the normal equations."""
    upper = np.triu_indices(FEATURES)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, len(upper[0]) + FEATURES))
        for batch in batches:
            features = model.features(_matrix(batch.column("statistics")))
            label, half = batch.column("label").to_numpy(), batch.column("half").to_numpy()
            for k in (0, 1):
                part = features[half == k]
                sums[k] += np.append((part.T @ part)[upper], part.T @ label[half == k])
        for k in (0, 1):
            yield pa.RecordBatch.from_pydict({"half": np.full(sums.shape[1], k, np.int32),
                                              "cell": np.arange(sums.shape[1], dtype=np.int32), "value": sums[k]})

    cells = (rows.mapInArrow(add_up, "half int, cell int, value double")
             .groupBy("half", "cell").agg(F.sum("value").alias("value")).orderBy("half", "cell").toArrow())
    found = {}
    for k, values in enumerate(cells.column("value").to_numpy().reshape(2, -1)):
        matrix = np.zeros((FEATURES, FEATURES))
        matrix[upper] = values[:-FEATURES]
        found[k] = matrix + np.triu(matrix, 1).T, values[-FEATURES:]
    return found


def _solved(matrix: np.ndarray, right: np.ndarray) -> np.ndarray:
    rows = matrix[-1, -1]  # the constant feature counts the rows
    return np.linalg.solve(matrix + np.eye(FEATURES) * (RIDGE * rows + 1e-9), right)


def isotonic(scores: np.ndarray, labels: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rising curve nearest to the mean labels of ascending scores: the centre and value of each level part.

    Neighbouring groups are merged as long as a later one has a lower mean.
    """
    parts: list[tuple[float, float, float]] = []  # rows, sum of labels, sum of scores
    for score, label, count in zip(scores, labels, counts, strict=True):
        part = (count, label, score * count)
        while parts and parts[-1][1] * part[0] >= part[1] * parts[-1][0]:
            part = tuple(a + b for a, b in zip(parts.pop(), part, strict=True))
        parts.append(part)
    rows, ones, total = np.array(parts, float).T
    return total / rows, ones / rows


def fit_quality(labelled: DataFrame, statistics_column: str = "statistics",
                label_column: str = "quality") -> QualityModel:
    """Train on all labelled rows; what reaches the Spark driver does not depend on their number.

    Rows with a null label are left out; repeated rows count as often as they occur. If a
    class is missing, the model gives every text the share of rows with label 1, or 0
    without any rows.
    """
    ship_package(labelled.sparkSession)
    rows = labelled.where(F.col(label_column).isNotNull()).select(
        F.col(statistics_column).alias("statistics"), (F.col(label_column) > 0).cast("double").alias("label"),
        F.pmod(F.xxhash64(statistics_column), F.lit(2)).cast("int").alias("half"))
    moments = rows.select("label", F.posexplode("statistics").alias("at", "value")).groupBy("at").agg(
        F.avg("label").alias("rate"), F.avg("value").alias("center"), F.stddev_pop("value").alias("spread")
    ).orderBy("at").toPandas()
    model = QualityModel(base_rate=float(moments["rate"].iloc[0]) if len(moments) else 0.0)
    if model.base_rate in (0.0, 1.0):
        return model
    model.center, model.spread = moments["center"].to_numpy(), moments["spread"].to_numpy() + 1e-6
    sums = _equation_sums(rows, model)
    model.weights = _solved(*(a + b for a, b in zip(*sums.values(), strict=True)))
    of_other_half = np.stack([_solved(*sums[1]), _solved(*sums[0])])

    def cross_score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weights = of_other_half[batch.column("half").to_numpy()]
            score = (model.features(_matrix(batch.column("statistics"))) * weights).sum(axis=1)
            step = np.round(np.clip(score, -1, 2) * SCORE_STEPS).astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(step), batch.column("label")], names=["step", "label"])

    steps = (rows.mapInArrow(cross_score, "step int, label double").groupBy("step")
             .agg(F.sum("label").alias("ones"), F.count(F.lit(1)).alias("rows")).orderBy("step").toPandas())
    model.scores, model.chances = isotonic(steps["step"].to_numpy() / SCORE_STEPS, steps["ones"].to_numpy(),
                                           steps["rows"].to_numpy())
    return model


def score_quality(docs: DataFrame, model: QualityModel, statistics_column: str = "statistics",
                  score_column: str = "score") -> DataFrame:
    """Add each row's chance of label 1; all columns are kept but one already named ``score_column``."""
    ship_package(docs.sparkSession)
    docs = docs.select(*(name for name in docs.columns if name != score_column))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = model.score(_matrix(batch.column(statistics_column)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found)],
                                             names=[*batch.schema.names, score_column])

    return docs.mapInArrow(score, StructType([*docs.schema.fields, StructField(score_column, DoubleType())]))
