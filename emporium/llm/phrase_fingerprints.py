"""Fingerprints of the phrases into which Lempel-Ziv compression cuts a text.

Each text is parsed into dictionary phrases: the next phrase is the shortest piece
that has not been a phrase yet. Texts that compress well together share many
phrases. The phrase set is hashed, the hashes are dealt into :data:`BINS` bins, and
the lowest hash of each bin forms the fingerprint. The share of equal bins estimates
how much of their phrase sets two texts have in common.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.llm.ordering import descending_ranges
from emporium.llm.textbatches import joined_bytes, range_hashes, text_slices

BINS = 128
#: What a bin without phrases holds. Lowest hashes are kept to 16 bits, as 0 to 0xFFFE.
NOTHING = 0xFFFF


def parse(text: str, phrases: set[str], phrase: str = "") -> str:
    """Add the phrases of ``text`` to ``phrases`` and return the unfinished last one, to go on from."""
    add = phrases.add
    for character in text:
        phrase += character
        if phrase not in phrases:
            add(phrase)
            phrase = ""
    return phrase


def signatures(phrase_sets: list[list[str]]) -> np.ndarray:
    """The fingerprint of each phrase set, as a row of :data:`BINS` small numbers."""
    data, starts = joined_bytes(pa.array([x for phrases in phrase_sets for x in phrases], pa.large_string()))
    hashes = range_hashes(data, starts)
    row = np.repeat(np.arange(len(phrase_sets)), [len(phrases) for phrases in phrase_sets])
    lowest = np.full(len(phrase_sets) * BINS, np.uint64(2**64 - 1))
    np.minimum.at(lowest, row * BINS + (hashes % np.uint64(BINS)).astype(np.int64), hashes >> np.uint64(7))
    # The lowest hashes are small numbers: their upper bits say little, the lower ones are even.
    short = np.where(lowest == np.uint64(2**64 - 1), NOTHING, lowest % np.uint64(NOTHING))
    return short.astype(">u2").reshape(len(phrase_sets), BINS)


def likeness(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Of the bins that either row's fingerprint fills, the share that is equal; 1 for two empty texts."""
    filled = (left != NOTHING) | (right != NOTHING)
    total = filled.sum(axis=-1)
    return np.where(total == 0, 1.0, ((left == right) & filled).sum(axis=-1) / np.maximum(total, 1))


def _phrases(text: str, keep: int, others: str) -> tuple[list[str], list[str]]:
    """The phrases of ``text``, and of its first ``keep`` characters followed by ``others``."""
    phrases: set[str] = set()
    open_phrase = parse(text[:keep], phrases)
    edited = phrases.copy()
    # An unfinished phrase is in its set already, but says how the text ends.
    return ([parse(text[keep:], phrases, open_phrase) + "\0", *phrases],
            [parse(others, edited, open_phrase) + "\0", *edited])


def fingerprint_edits(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Fingerprint each text and a half-replaced copy, and compare both with each other and with the next text.

    The next text is that of the next lower id; after the lowest comes the highest.
    Its beginning replaces the last half of the copy. Null texts count as empty and
    null ids as the lowest; rows of equal id follow each other in the order of their
    texts. Returns one row per input row: the id column, ``n_chars``,
    ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``, ``near_edited`` and
    ``near_next``.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("id"),
                       F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    ranged = descending_ranges(rows, "id").select("id", "text", "range", "is_next")
    return ranged.mapInArrow(_compare, "id bigint, n_chars bigint, edited_sha256 string, fingerprint string, "
                                       "edited_fingerprint string, near_edited double, near_next double"
                             ).withColumnRenamed("id", id_column)


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    waiting: list[tuple] = []  # the last row, as long as the row after it is not known
    for batch in text_slices(batches):
        columns = (batch.column(name).to_pylist() for name in ("id", "text", "range", "is_next"))
        rows = [*waiting, *zip(*columns, strict=True)]
        waiting = rows[-1:]
        yield _compare_rows(rows)


def _compare_rows(rows: list[tuple]) -> pa.RecordBatch:
    """The results of those rows that are followed by another row of their range."""
    at, texts, whole, changed = [], [], [], []
    for i, (_, text, part, is_next) in enumerate(rows):
        keep, others = len(text), ""
        if i + 1 < len(rows) and not is_next and rows[i + 1][2] == part:
            keep -= len(text) // 2
            others = rows[i + 1][1][:len(text) // 2]
            at.append(i)
            texts.append(text[:keep] + others)
        own, edited = _phrases(text, keep, others)
        whole.append(own)
        changed.append(edited)
    own, edited = signatures(whole), signatures([changed[i] for i in at])
    here, after = own[at], own[[i + 1 for i in at]]
    return pa.RecordBatch.from_arrays([
        pa.array([rows[i][0] for i in at], pa.int64()),
        pa.array([len(rows[i][1]) for i in at], pa.int64()),
        pa.array([hashlib.sha256(text.encode()).hexdigest() for text in texts], pa.string()),
        pa.array([row.tobytes().hex() for row in here], pa.string()),
        pa.array([row.tobytes().hex() for row in edited], pa.string()),
        pa.array(likeness(here, edited), pa.float64()),
        pa.array(likeness(here, after), pa.float64()),
    ], names=["id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])
