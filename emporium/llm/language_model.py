"""Scores texts with a log-bilinear language model.

The model predicts each word's class from the two before it. The most frequent words
are a class each, all other words share one, and a text's end has its own. A class's
score is the product of its vector with the sum of the two context vectors, plus a
bias. The vectors are trained by noise-contrastive estimation in numpy: every task
trains on its own texts from the same start, and the results are averaged, weighted by
their tokens. Batched matrix products then give the normaliser of every possible
context, so that each token's probability is exact. Within the shared class, a word has
the probability of its add-one smoothed corpus count.

Word counts cover the whole training corpus and stay distributed. Only a fixed number
of frequent words goes to every task; the counts of all others meet the texts in a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.llm.textbatches import joined_bytes, lower_case, range_hashes, text_slices, words
from emporium.session import new_work_dir

#: Words with a class of their own, and words whose counts every task knows.
CLASSES, FREQUENT = 510, 50_000
OTHER, END = 0, CLASSES + 1
WIDTH = 24
BATCH, NOISE, RATE = 1024, 64, 0.15


@dataclass
class Vocabulary:
    """Counts of the training corpus: totals, and the most frequent words by hash."""

    tokens: int
    distinct: int
    texts: int
    hashes: np.ndarray
    counts: np.ndarray
    classes: np.ndarray

    @property
    def class_counts(self) -> np.ndarray:
        """Training tokens of each class."""
        found = np.zeros(CLASSES + 2)
        np.add.at(found, self.classes, self.counts)
        found[END] = self.texts
        found[OTHER] = self.tokens - found[1:].sum()
        return found

    @property
    def other_slots(self) -> float:
        """What the smoothed counts of the shared class add up to, with one place for an unseen word."""
        return float(self.class_counts[OTHER] + self.distinct - (self.classes > 0).sum() - (self.texts > 0) + 1)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each word's class, and its count (-1 if it is not among the frequent words)."""
        if not len(self.hashes):
            return np.zeros(len(hashes), np.int64), np.full(len(hashes), -1)
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        known = self.hashes[at] == hashes
        return np.where(known, self.classes[at], OTHER), np.where(known, self.counts[at], -1)


@dataclass
class Model:
    """Vectors of the context two and one words back, of the predicted class, and its bias."""

    second: np.ndarray
    first: np.ndarray
    target: np.ndarray
    bias: np.ndarray
    normaliser: np.ndarray | None = None

    @classmethod
    def start(cls, chances: np.ndarray) -> Model:
        """The same small random vectors everywhere; the biases are the classes' log frequencies."""
        random = np.random.Generator(np.random.PCG64(7))
        vectors = [(random.standard_normal((len(chances), WIDTH)) * 0.02).astype(np.float32) for _ in range(3)]
        return cls(*vectors, np.log(chances).astype(np.float32))

    def flat(self) -> np.ndarray:
        return np.concatenate([x.ravel() for x in (self.second, self.first, self.target, self.bias)])

    @classmethod
    def from_flat(cls, values: np.ndarray) -> Model:
        size = len(values) // (3 * WIDTH + 1)
        vectors = values[:-size].astype(np.float32).reshape(3, size, WIDTH)
        return cls(*vectors, values[-size:].astype(np.float32))

    def normalise(self) -> None:
        """Compute the log normaliser of every pair of context classes."""
        self.normaliser = np.empty((len(self.bias), len(self.bias)), np.float32)
        for i, vector in enumerate(self.second):
            scores = (self.first + vector) @ self.target.T + self.bias
            top = scores.max(axis=1)
            self.normaliser[i] = top + np.log(np.exp(scores - top[:, None]).sum(axis=1))

    def log_probability(self, second: np.ndarray, first: np.ndarray, target: np.ndarray) -> np.ndarray:
        """The natural log-probability of each class after its context."""
        scores = np.einsum("ij,ij->i", self.second[second] + self.first[first], self.target[target])
        return scores + self.bias[target] - self.normaliser[second, first]

    def train(self, second: np.ndarray, first: np.ndarray, target: np.ndarray, weight: np.ndarray,
              chances: np.ndarray, random: np.random.Generator, squares: list[np.ndarray]) -> None:
        """One pass of noise-contrastive estimation over weighted examples, with adaptive steps."""
        size, cumulative, offset = len(chances), np.cumsum(chances), np.log(NOISE * chances).astype(np.float32)
        order = random.permutation(len(target))
        for at in range(0, len(order), BATCH):
            i = order[at:at + BATCH]
            a, b, w, n = second[i], first[i], target[i], weight[i].astype(np.float32)
            context = self.second[a] + self.first[b]
            noise = np.minimum(np.searchsorted(cumulative, random.random(NOISE)), size - 1)
            hit = np.einsum("ij,ij->i", context, self.target[w]) + self.bias[w] - offset[w]
            miss = context @ self.target[noise].T + self.bias[noise] - offset[noise]
            # How far each decision, data or noise, is from certain.
            hit = n / (1 + np.exp(np.clip(hit, -30, 30)))
            miss = -n[:, None] / (1 + np.exp(np.clip(-miss, -30, 30)))
            to_context = hit[:, None] * self.target[w] + miss @ self.target[noise]
            to_target = _summed(w, hit[:, None] * context, size)
            np.add.at(to_target, noise, miss.T @ context)
            to_bias = np.bincount(w, hit, size) + np.bincount(noise, miss.sum(axis=0), size)
            slopes = (_summed(a, to_context, size), _summed(b, to_context, size), to_target, to_bias)
            for values, slope, square in zip((self.second, self.first, self.target, self.bias), slopes, squares,
                                             strict=True):
                slope = slope / n.sum()
                square += slope ** 2
                values += (RATE * slope / (np.sqrt(square) + 1e-8)).astype(np.float32)


def _summed(index: np.ndarray, rows: np.ndarray, size: int) -> np.ndarray:
    return np.stack([np.bincount(index, column, size) for column in rows.T], axis=1)


def _word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, rows = joined_bytes(texts)
    letters, starts, first = words(lower_case(data), rows)
    return range_hashes(letters, starts).view(np.int64), first


def _contexts(classes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Two context classes and the class of every token, ends included, and where each text begins."""
    target = np.insert(classes, first[1:], END)
    starts = first + np.arange(len(first))
    before = np.concatenate([[END, END], target])
    second, previous = before[:-2].copy(), before[1:-1].copy()
    second[starts[:-1]] = END  # before a text's first word there is its border
    short = starts[:-1] + 1
    second[short[short < len(target)]] = END
    return second, previous, target, starts


def count_words(texts: DataFrame) -> DataFrame:
    """How often each word of column ``text`` occurs: ``word`` (its hash) and ``count``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, limit=4 << 20):
            found, counts = np.unique(_word_hashes(batch.column("text"))[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts)], names=["word", "count"])

    return texts.select("text").mapInArrow(count, "word bigint, count bigint").groupBy("word").agg(
        F.sum("count").alias("count"))


def _train(texts: DataFrame, vocabulary: Vocabulary) -> Model:
    shared = texts.sparkSession.sparkContext.broadcast(vocabulary)

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        chances = (known.class_counts + 1) / (known.class_counts + 1).sum()
        model, tokens = Model.start(chances), 0
        random = np.random.Generator(np.random.PCG64(11))
        squares = [np.full(x.shape, 1e-6) for x in (model.second, model.first, model.target, model.bias)]
        for batch in text_slices(batches, limit=4 << 20):
            hashes, first = _word_hashes(batch.column("text"))
            second, previous, target, _ = _contexts(known.find(hashes)[0], first)
            tokens += len(target)
            size = len(chances)
            found, weight = np.unique((second * size + previous) * size + target, return_counts=True)
            model.train(found // size // size, found // size % size, found % size, weight, chances, random, squares)
        if tokens:
            values = model.flat()
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(len(values), dtype=np.int32)), pa.array(values.astype(np.float64) * tokens),
                 pa.array(np.full(len(values), tokens))], names=["place", "value", "tokens"])

    # One row for each number in the model, whatever the number of tasks.
    averaged = (texts.select("text").mapInArrow(train, "place int, value double, tokens bigint").groupBy("place")
                .agg((F.sum("value") / F.sum("tokens")).alias("value")).toArrow().sort_by("place"))
    counts = vocabulary.class_counts + 1
    model = Model.from_flat(averaged.column("value").to_numpy()) if averaged.num_rows else Model.start(
        counts / counts.sum())
    model.normalise()
    return model


def score_texts(docs: DataFrame, in_training: Column, id_column: str = "doc_id",
                text_column: str = "text") -> DataFrame:
    """Train on the rows where ``in_training`` holds, and score all rows.

    Words are what stands between ASCII white space, with A to Z in lower case; each
    text ends with one more token. Returns one row per input row: the id column,
    ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (the text's log10 probability by smoothed word counts alone) and
    ``score`` (by the model). Null texts count as empty; repeated rows and null ids are
    kept as they are.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"),
                       (~F.coalesce(in_training, F.lit(False))).alias("held_out"))
    training = rows.where(~F.col("held_out"))
    path = new_work_dir(spark, "word-counts")
    count_words(training).write.parquet(path)
    counts = spark.read.parquet(path)
    totals = counts.agg(F.coalesce(F.sum("count"), F.lit(0)).alias("tokens"), F.count(F.lit(1)).alias("n")).head()
    texts = training.count()
    top = counts.orderBy(F.desc("count"), "word").limit(FREQUENT).toArrow()
    hashes, frequency = top.column("word").to_numpy(), top.column("count").to_numpy()
    order = np.argsort(hashes)
    classes = np.where(np.arange(len(hashes)) < CLASSES, np.arange(len(hashes)) + 1, OTHER)
    vocabulary = Vocabulary(totals["tokens"] + texts, totals["n"] + (texts > 0), texts,
                            hashes[order], frequency[order], classes[order])
    model = _train(training, vocabulary)
    shared = spark.sparkContext.broadcast((vocabulary, model))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, fitted = shared.value
        number = TaskContext.get().partitionId() << 40
        for batch in text_slices(batches):
            found, first = _word_hashes(batch.column("text"))
            kinds, seen = known.find(found)
            second, previous, target, starts = _contexts(kinds, first)
            text = np.repeat(np.arange(batch.num_rows), np.diff(starts))
            model_log = np.bincount(text, fitted.log_probability(second, previous, target), batch.num_rows)
            text = np.repeat(np.arange(batch.num_rows), np.diff(first))
            frequent = seen >= 0
            logs = np.log10(np.maximum(seen, 0) + 1.0)
            sums = [np.bincount(text, part, batch.num_rows) for part in
                    (frequent, logs, logs * (kinds == OTHER), kinds == OTHER)]
            rare_text, rare = text[~frequent], found[~frequent]
            ends = np.searchsorted(rare_text, np.arange(batch.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                pa.array(np.arange(batch.num_rows) + number), batch.column("id"), batch.column("held_out"),
                pa.array(np.diff(starts)), pa.array(model_log / np.log(10)), *map(pa.array, sums),
                pa.ListArray.from_arrays(pa.array(ends), pa.array(rare))],
                names=["row", "id", "held_out", "n_tokens", "classes", "known", "logs", "other_logs", "others", "rare"])
            number += batch.num_rows

    kind = rows.schema["id"].dataType.simpleString()
    path = new_work_dir(spark, "text-words")
    rows.mapInArrow(score, f"row bigint, id {kind}, held_out boolean, n_tokens bigint, classes double, known double, "
                           "logs double, other_logs double, others double, rare array<bigint>").write.parquet(path)
    scored = spark.read.parquet(path)
    rare = (scored.select("row", F.explode("rare").alias("word")).join(counts, "word")
            .groupBy("row").agg(F.count(F.lit(1)).alias("rare_known"),
                                F.sum(F.log10(F.col("count") + 1)).alias("rare_logs")))
    smoothed = float(vocabulary.tokens + vocabulary.distinct + 1)
    rare_logs, end_log = F.coalesce("rare_logs", F.lit(0.0)), float(np.log10(texts + 1))
    return scored.drop("rare").join(rare, "row", "left").select(
        F.col("id").alias(id_column), "held_out", "n_tokens",
        (F.col("known") + F.coalesce("rare_known", F.lit(0)) + int(texts > 0)).cast("long").alias("n_known"),
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        (F.col("logs") + rare_logs + end_log - F.col("n_tokens") * float(np.log10(smoothed))).alias("base_score"),
        (F.col("classes") + F.col("other_logs") + rare_logs
         - F.col("others") * float(np.log10(vocabulary.other_slots))).alias("score"))
