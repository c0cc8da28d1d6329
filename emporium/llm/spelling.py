"""Groups spelling variants: frequent words, and the rarer words one edit away from them.

Which words are near is found with partition-and-enumerate signatures. A word's letters
form a multiset, that is a vector of zeros and ones with an entry for each letter and
count. One inserted or deleted letter changes one entry, one replaced letter two. The
letters are dealt to parts, and each choice of parts that could have stayed the same gives
a signature; near words then share one at least, so an equi-join finds them all, and
comparing the words settles the rest. Since one edit leaves one half of a word alone,
signatures are taken of the other half and carry the unchanged one, which keeps
rearranged letters apart.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.llm.shipping import ship_package
from emporium.llm.textbatches import mixed
from emporium.session import new_work_dir

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: A word's form must occur this many times as often as the word.
DOMINANCE = 2
#: How signatures meet: words of one length among themselves, a shorter word with a longer one.
LEVEL, SHORTER, LONGER = 0, 1, 2


def letter_runs(docs: DataFrame, least: int = 1, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every run of ``least`` or more letters (A to Z and U+00C0 to U+00FF) as a row ``id``, ``run``.

    Only A to Z are lower-cased. A null text has no runs.
    """
    runs = docs.select(F.col(id_column).alias("id"), F.explode(
        F.regexp_extract_all(text_column, F.lit(f"[A-Za-z\\u00C0-\\u00FF]{{{least},}}"), 0)).alias("run"))
    # Most runs are in lower case already, and lower() sees that faster than translate().
    return runs.withColumn("run", F.when(F.lower("run") == F.col("run"), F.col("run"))
                           .otherwise(F.translate("run", CAPITALS, CAPITALS.lower())))


def count_words(runs: DataFrame, least_length: int = 5, least_count: int = 3, column: str = "run") -> DataFrame:
    """The distinct words (``word``) of at least that length and count, and how often each occurs (``n``)."""
    return (runs.where(F.length(column) >= least_length).groupBy(F.col(column).alias("word"))
            .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least_count))


def _before(values: np.ndarray) -> np.ndarray:
    """The sum of all values before each place, and the total."""
    return np.append(np.uint64(0), np.cumsum(values, dtype=np.uint64))


def signatures(words: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """Signatures of all words as pairs of a kind and one 64-bit number for each word.

    Two words that differ by one letter share a number of the kind ``LEVEL`` if they are
    equally long; else one of the kind ``SHORTER`` equals one of the kind ``LONGER``.
    """
    size = pc.utf8_length(words).to_numpy().astype(np.int64)
    end = np.cumsum(size)
    start = end - size
    letters = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), np.uint32).astype(np.uint64)
    place = np.arange(len(letters), dtype=np.int64)
    # Sums over letters and places stand for a piece of text, sums over letters alone for a multiset.
    from_start = _before(mixed(letters + ((place - np.repeat(start, size) + 1).astype(np.uint64) << np.uint64(32))))
    from_end = _before(mixed(letters + ((np.repeat(end, size) - place).astype(np.uint64) << np.uint64(32))))
    value = mixed(letters + np.uint64(1 << 60))
    for kind, entries in ((LEVEL, 2), (SHORTER, 1), (LONGER, 1)):
        parts = [_before(np.where(letters % np.uint64(2 * entries) == part, value, np.uint64(0)))
                 for part in range(2 * entries)]
        extra = int(kind == LONGER)
        shorter = size - extra
        for side in (0, 1):
            cut = start + shorter // 2 + side * extra
            same = from_end[end] - from_end[cut] if side else from_start[cut] - from_start[start]
            first, last = (start, cut) if side else (cut, end)
            for chosen in combinations(range(2 * entries), entries):
                label = (shorter * 64 + entries * 32 + side * 16 + sum(1 << part for part in chosen)).astype(np.uint64)
                letters_left = sum((parts[part][last] - parts[part][first] for part in chosen), np.uint64(0))
                yield kind, mixed(mixed(same + label) + letters_left)


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of words that differ by one inserted, deleted or replaced letter, once from either side.

    ``words`` holds distinct words (``word``, ``n``). Returns ``word``, ``near`` and ``near_n``.
    """
    ship_package(words.sparkSession)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for kind, keys in signatures(batch.column("word")):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys.view(np.int64)), pa.array(np.full(len(keys), kind, np.int8)), *batch.columns],
                    names=["key", "kind", "word", "n"])

    signed = words.select("word", "n").mapInArrow(sign, "key long, kind byte, word string, n long")
    one = signed.where(F.col("kind") != LONGER)
    other = signed.where(F.col("kind") != SHORTER).select("key", F.col("kind").alias("as"), F.col("word").alias("near"),
                                                          F.col("n").alias("near_n"))
    # Spark takes the signatures to be about as small as the words, and would send them through the driver to all tasks.
    found = one.join(other.hint("merge"), "key").where(((F.col("as") == LONGER) | (F.col("word") < F.col("near")))
                                         & (F.levenshtein("word", "near", 1) == 1))
    return (found.select(F.inline(F.array(
                F.struct("word", "near", "near_n"),
                F.struct(F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n")))))
            .repartition("word").dropDuplicates(["word", "near"]))


def _stored(rows: DataFrame) -> DataFrame:
    path = new_work_dir(rows.sparkSession, "spelling")
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def group_variants(words: DataFrame) -> DataFrame:
    """The form that each word is a variant of, and the root that its forms lead to.

    ``words`` holds distinct words (``word``, ``n``). A word's ``form`` is its most frequent
    near word (ties: the first in code-point order), if that occurs at least
    :data:`DOMINANCE` times as often; else null. ``root`` is the last form reached from the
    word, or the word itself. ``n_near`` counts its near words, ``form_n`` is the form's count.
    """
    words = _stored(words.select("word", "n"))
    best = near_words(words).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    has_form = -F.col("best.less") >= DOMINANCE * F.col("n")
    forms = _stored(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(has_form, F.col("best.near")).alias("form"),
        F.when(has_form, -F.col("best.less")).alias("form_n")))
    # Each round doubles the steps taken. Counts at least double with each step, so few rounds are needed.
    links = forms.where(F.col("form").isNotNull()).select("word", F.col("form").alias("root"))
    moving = True
    while moving:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = _stored(links.join(onward, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        moving = not links.where("moved").isEmpty()
    return forms.join(links.select("word", "root"), "word", "left").select(
        "word", "n", "form", F.coalesce("root", "word").alias("root"), "n_near", "form_n")
