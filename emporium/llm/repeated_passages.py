"""Removes every byte of a corpus that lies in a long passage occurring more than once.

Two equal passages of 200 bytes must first meet. In each passage, the 128-byte string
with the lowest hash is its anchor, so equal passages have equal anchors, and the
neighbouring passages of a text mostly share theirs. A run of passages with one anchor is
a segment. Anchors that occur once cannot belong to a repeat and are dropped; segments
that occur twice as a whole are repeats as a whole. What remains are segments that share
an anchor but differ, at the edges of copied passages. They are joined into one string
for each anchor, and its suffix array puts equal passages next to each other. An anchor of
a frequent passage has too many of them for one task. There, each of a segment's passages,
at most 73, is hashed, and the hashes are counted.

Texts are told apart by a 64-bit hash; one wrong match is expected in billions of texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.llm.suffix_order import suffix_array
from emporium.llm.textbatches import BYTE_VALUES, MULTIPLIER, joined_bytes, mixed, text_slices
from emporium.session import new_work_dir

PASSAGE, ANCHOR = 200, 128
CONTEXT = PASSAGE - ANCHOR
#: Differing segments of one anchor beyond which their passages are counted by hash.
MANY = 2_000


def _window_hashes(values: np.ndarray, size: int) -> np.ndarray:
    """A hash of each ``size`` consecutive values; ``size`` is a power of two."""
    length = 1
    while length < size:
        values = values[:-length] * np.uint64(pow(int(MULTIPLIER), length, 2**64)) + values[length:]
        length *= 2
    return mixed(values)


def _lowest(values: np.ndarray, size: int) -> np.ndarray:
    """The position of the lowest value (the leftmost of equal ones) in each window of ``size``."""
    low, at, length = values, np.arange(len(values), dtype=np.int32), 1
    while length < size:
        step = min(length, size - length)
        right = low[step:] < low[:-step]
        at = np.where(right, at[step:], at[:-step])
        low = np.where(right, low[step:], low[:-step])
        length += step
    return at


def find_segments(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(row, start, number of passages, place of the anchor, anchor, hash of it all) of every segment."""
    data, rows = joined_bytes(texts)
    if len(data) < PASSAGE:
        return (np.zeros(0, np.int64),) * 4 + (np.zeros(0, np.uint64),) * 2
    values = BYTE_VALUES[data]
    anchors = _window_hashes(values, ANCHOR)
    at = _lowest(anchors, CONTEXT + 1)
    whole = np.ones(len(at), bool)
    for end in rows[1:-1]:
        whole[max(0, end - PASSAGE + 1):end] = False
    changes = np.flatnonzero((at[1:] != at[:-1]) | (whole[1:] != whole[:-1])) + 1
    start, stop = np.append(0, changes), np.append(changes, len(at))
    start, stop = start[whole[start]], stop[whole[start]]
    row = np.searchsorted(rows, start, side="right") - 1
    # The first and the last passage of a segment overlap in its anchor: together they are all of it.
    eights = _window_hashes(values, 8)
    sums = np.zeros(len(eights) + 1, np.uint64)
    powers = np.cumprod(np.full(len(eights), MULTIPLIER))
    np.cumsum(eights * powers, out=sums[1:])
    inverse = np.cumprod(np.full(len(eights) + 1, np.uint64(pow(int(MULTIPLIER), -1, 2**64))))
    whole_hash = mixed((sums[stop + PASSAGE - 8] - sums[start]) * inverse[start] + (stop - start).astype(np.uint64))
    anchor = anchors[at[start]]
    return row, start - rows[row], stop - start, at[start] - start, anchor, mixed(whole_hash + anchor)


def _list_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        row, start, passages, place, anchor, segment = find_segments(batch.column("text"))
        yield pa.RecordBatch.from_arrays(
            [batch.column("key").take(pa.array(row)), *(pa.array(x.astype(np.int32)) for x in (start, passages, place)),
             pa.array(anchor.view(np.int64)), pa.array(segment.view(np.int64))],
            names=["key", "start", "passages", "place", "anchor", "segment"])


def repeated_starts(segments: list[bytes], places: list[int]) -> list[np.ndarray]:
    """Which passages of segments with a common anchor occur in two of them.

    ``places`` are the anchor's positions. The anchor is the same everywhere, so one
    symbol stands for it. Returns the offsets of the repeated passages in each segment.
    """
    symbols, starts, size = [], [], 0
    for segment, place in zip(segments, places, strict=True):
        shown = np.frombuffer(segment, np.uint8).astype(np.int64) + 2
        starts.append(size)
        symbols += [shown[:place], [1], shown[place + ANCHOR:], [0]]
        size += len(shown) - ANCHOR + 2
    text = np.concatenate(symbols)
    order = suffix_array(text)
    # Only passages matter: they begin at most CONTEXT symbols before their anchor and end within the segment.
    owner = np.searchsorted(starts, order, side="right") - 1
    offset = order - np.array(starts)[owner]
    lengths = np.array([len(segment) for segment in segments])
    fits = (offset <= np.array(places)[owner]) & (offset + PASSAGE <= lengths[owner])
    order, owner, offset = order[fits], owner[fits], offset[fits]
    shown = np.lib.stride_tricks.sliding_window_view(text, CONTEXT + 1)
    equal = np.zeros(len(order) + 1, bool)
    for at in range(0, len(order) - 1, 10_000):
        part = shown[order[at:at + 10_001]]
        equal[at + 1:at + len(part)] = (part[1:] == part[:-1]).all(axis=1)
    repeated = equal[:-1] | equal[1:]
    owner, offset = owner[repeated], offset[repeated]
    return [offset[owner == i] for i in range(len(segments))] if len(segments) < 50 else np.split(
        offset[np.argsort(owner, kind="stable")], np.cumsum(np.bincount(owner, minlength=len(segments)))[:-1])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the listed segments of each text."""
    for batch in text_slices(batches):
        found = []
        for key, text, listed in zip(*(batch.column(name).to_pylist() for name in ("key", "text", "listed")), strict=True):
            data = text.encode()
            for x in listed:
                segment = data[x["start"]:x["start"] + x["passages"] + PASSAGE - 1]
                found.append((x["anchor"], key, x["start"], x["place"], segment))
        columns = zip(*found, strict=True) if found else ([],) * 5
        kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary())
        yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(columns, kinds, strict=True)],
                                         names=["anchor", "key", "start", "place", "segment"])


def _hash_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A hash of every passage of the listed segments of each text."""
    for batch in _cut(batches):
        hashes = []
        for segment in batch.column("segment").to_pylist():
            # The first and the last 128 bytes of a passage overlap: together they are all of it.
            parts = _window_hashes(BYTE_VALUES[np.frombuffer(segment, np.uint8)], ANCHOR)
            hashes.append(mixed(parts[:-CONTEXT] * MULTIPLIER + parts[CONTEXT:]).view(np.int64))
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(name) for name in ("anchor", "key", "start")), pa.array(hashes, pa.list_(pa.int64()))],
            names=["anchor", "key", "start", "hashes"])


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the segments of each anchor; rows come sorted by it."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns), strict=True))
    for _, group in groupby(rows, key=lambda row: row[0]):
        group = list(group)
        if len(group) < 2:
            continue
        keys, starts, ends = [], [], []
        for row, offsets in zip(group, repeated_starts([x[4] for x in group], [x[3] for x in group]), strict=True):
            if len(offsets):
                offsets = np.sort(offsets)
                breaks = np.flatnonzero(np.diff(offsets) > 1)
                keys += [row[1]] * (len(breaks) + 1)
                starts += (offsets[np.append(0, breaks + 1)] + row[2]).tolist()
                ends += (offsets[np.append(breaks, len(offsets) - 1)] + row[2] + PASSAGE).tolist()
        yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(starts, pa.int32()),
                                          pa.array(ends, pa.int32())], names=["key", "start", "end"])


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        found = []
        for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist(), strict=True):
            data, kept, runs, end = text.encode(), [], 0, 0
            for start, stop in sorted((x["start"], x["end"]) for x in spans or ()):
                if start > end or not runs:
                    kept.append(data[end:start])
                    runs += 1
                end = max(end, stop)
            rest = b"".join([*kept, data[end:]])
            found.append((len(data), len(data) - len(rest), runs, hashlib.sha256(rest).hexdigest(), rest))
        columns = [pa.array(column, kind) for column, kind in zip(
            zip(*found, strict=True), (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()), strict=True)]
        yield pa.RecordBatch.from_arrays([batch.column("id"), *columns],
                                         names=["id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])


def remove_repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Take out of every text each byte that a repeated 200-byte string covers.

    Strings are compared within and across texts, as UTF-8 bytes, on the texts as given,
    and never run over the end of a text. Returns one row per input row: the id column,
    ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs), ``kept_sha256`` and
    ``kept`` (the remaining bytes). Null texts count as empty; repeated rows are copies of
    each other, so all their long passages go.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = docs.select(F.col(id_column).alias("id"), F.xxhash64(text).alias("key"), text.alias("text"))

    def stored(table: DataFrame, name: str) -> DataFrame:
        path = new_work_dir(spark, name)
        table.write.parquet(path)
        return spark.read.parquet(path)

    # Listed twice, once to count anchors: that costs less than keeping the segments, most of which are unique.
    segments = rows.select("key", "text").mapInArrow(
        _list_segments, "key bigint, start int, passages int, place int, anchor bigint, segment bigint")
    repeated = segments.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("anchor")
    shared = stored(segments.join(repeated, "anchor"), "shared-segments")
    kinds = stored(shared.groupBy("anchor", "segment").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("key", "start", "passages", "place")).alias("at")), "segment-kinds")
    whole = shared.join(kinds.where("n > 1").select("segment"), "segment").select(
        "key", "start", (F.col("start") + F.col("passages") + (PASSAGE - 1)).alias("end"))
    edges = kinds.groupBy("anchor").agg(F.count(F.lit(1)).alias("differing"), F.min("n").alias("least")).where(
        "differing > 1 and least = 1").select("anchor", "differing")

    def listed_texts(anchors: DataFrame) -> DataFrame:
        listed = kinds.join(anchors.select("anchor"), "anchor").select("at.*", "anchor").groupBy("key").agg(
            F.collect_list(F.struct("start", "passages", "place", "anchor")).alias("listed"))
        return rows.select("key", "text").join(listed, "key").dropDuplicates(["key"]).select("key", "text", "listed")

    cut = listed_texts(edges.where(F.col("differing") <= MANY)).mapInArrow(
        _cut, "anchor bigint, key bigint, start int, place int, segment binary")
    partly = cut.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(
        _compare, "key bigint, start int, end int")
    frequent = edges.where(F.col("differing") > MANY)
    if not frequent.isEmpty():
        passages = stored(listed_texts(frequent).mapInArrow(
            _hash_passages, "anchor bigint, key bigint, start int, hashes array<bigint>"), "passages").select(
            "anchor", "key", "start", F.posexplode("hashes").alias("offset", "hash"))
        twice = passages.groupBy("anchor", "hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
        start = F.col("start") + F.col("offset")
        partly = partly.unionByName(passages.join(twice, ["anchor", "hash"]).select(
            "key", start.alias("start"), (start + PASSAGE).alias("end")))
    spans = whole.unionByName(partly).groupBy("key").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    return rows.join(spans, "key", "left").select("id", "text", "spans").mapInArrow(
        _remove, f"id {rows.schema['id'].dataType.simpleString()}, n_bytes bigint, n_removed bigint, n_spans bigint, "
                 "kept_sha256 string, kept binary").withColumnRenamed("id", id_column)
