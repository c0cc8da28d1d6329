"""Near-duplicate texts by weighted MinHash over word shingles.

A text is the multiset of its runs of five words. Its signature comes from Poisson
processes: each shingle has one process for each block of its weight (0 to 1, 1 to 2,
2 to 4, 4 to 8 and so on), whose points have a time, a height within the block and a
component of the signature. Points above the shingle's weight do not count, and each
component keeps the earliest time. Two texts then agree in a component with a chance
equal to their weighted Jaccard similarity. A process is followed only until it is
later than all components, so most shingles cost one or two points.

Signatures are cut into bands. Texts that share a band are compared exactly, and
similar ones are linked; the components of the links are the groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.llm.components import connected_components
from emporium.llm.textbatches import joined_bytes, lower_case, mixed, range_hashes, text_slices, words
from emporium.session import new_work_dir

SHINGLE_WORDS = 5
SIMILAR = 0.8
#: A pair at the limit shares no band once in twelve thousand; one at 0.3 shares one in twenty.
BANDS, BAND_ROWS = 24, 5
SIZE = BANDS * BAND_ROWS
#: Bytes of text of one band that are compared at once.
BLOCK_BYTES = 2 << 20
STEP = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93,
                               0xFF51AFD7ED558CCD)]


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, hash, weight) of every distinct shingle, sorted by row and hash.

    Words are compared in lower case. A text of one to four words is one shingle.
    """
    data, rows = joined_bytes(texts)
    letters, starts, first = words(lower_case(data), rows)
    hashes = range_hashes(letters, starts)
    count = np.diff(first)
    summed = np.zeros(len(hashes), np.uint64)
    row_of = np.repeat(np.arange(len(count)), count)
    left = np.repeat(first[1:], count) - np.arange(len(hashes))
    for k in range(SHINGLE_WORDS):
        here = left > k
        summed[here] += mixed(hashes[np.flatnonzero(here) + k] + STEP[k]) * STEP[k]
    whole = (left >= SHINGLE_WORDS) | ((left == np.repeat(count, count)) & (left < SHINGLE_WORDS))
    row_of, summed = row_of[whole], mixed(summed[whole])
    order = np.lexsort((summed, row_of))
    row_of, summed = row_of[order], summed[order]
    new = np.ones(len(summed), bool)
    new[1:] = (summed[1:] != summed[:-1]) | (row_of[1:] != row_of[:-1])
    at = np.flatnonzero(new)
    return row_of[at], summed[at], np.diff(np.append(at, len(summed)))


def signatures(row: np.ndarray, shingle: np.ndarray, weight: np.ndarray, texts: int) -> np.ndarray:
    """The earliest time of each signature component, for each text; infinite for texts without shingles."""
    blocks = np.ceil(np.log2(weight)).astype(np.int64) + 1
    which = np.repeat(np.arange(len(row)), blocks)
    block = np.arange(len(which)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    low = np.where(block > 0, 2.0 ** (block - 1), 0.0)
    length = np.maximum(low, 1.0)
    row, weight = row[which], weight[which]
    seed = mixed(shingle[which] + block.astype(np.uint64) * STEP[1])
    time = np.zeros(len(row))
    earliest = np.full(texts * SIZE, np.inf)
    while len(row):
        seed = mixed(seed + STEP[0])
        draw = mixed(seed ^ STEP[2])
        time = time - np.log(((seed >> np.uint64(11)).astype(np.float64) + 0.5) / 2.0 ** 53) / length
        height = low + length * ((draw >> np.uint64(32)).astype(np.float64) + 0.5) / 2.0 ** 32
        counts = height <= weight
        part = row * SIZE + (draw & np.uint64(0xFFFFFFFF)).astype(np.int64) % SIZE
        np.minimum.at(earliest, part[counts], time[counts])
        latest = earliest.reshape(texts, SIZE).max(axis=1)
        going = time < latest[row]
        row, weight, low, length, seed, time = (x[going] for x in (row, weight, low, length, seed, time))
    return earliest.reshape(texts, SIZE)


def band_hashes(earliest: np.ndarray) -> np.ndarray:
    """One hash for each band of each signature."""
    # Rounded, since the last bits of a logarithm depend on the processor.
    values = earliest.astype(np.float32).view(np.uint32).astype(np.uint64).reshape(-1, BANDS, BAND_ROWS)
    bands = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), values.shape[:2]).copy()
    for k in range(BAND_ROWS):
        bands = mixed(bands * STEP[3] + values[:, :, k])
    return bands


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, limit=1 << 20):
        earliest = signatures(*shingles(batch.column("text")), batch.num_rows)
        bands = band_hashes(earliest).view(np.int64)
        ends = np.arange(0, bands.size + 1, BANDS, dtype=np.int32)
        yield pa.RecordBatch.from_arrays(
            [batch.column("key"), pa.ListArray.from_arrays(pa.array(ends), pa.array(bands.reshape(-1)))],
            names=["key", "bands"])


def similarity(left: pa.Array, right: pa.Array) -> np.ndarray:
    """The exact weighted Jaccard similarity of each pair of texts."""
    rows, hashes, weights = (np.concatenate(x) for x in zip(shingles(left), shingles(right), strict=True))
    order = np.lexsort((hashes, rows))
    rows, hashes, weights = rows[order], hashes[order], weights[order]
    same = np.flatnonzero((rows[1:] == rows[:-1]) & (hashes[1:] == hashes[:-1]))
    shared = np.bincount(rows[same], np.minimum(weights[same], weights[same + 1]), len(left))
    total = np.bincount(rows, weights, len(left))
    return np.where(total > 0, shared / np.maximum(total - shared, 1), 0.0)


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, "left", limit=1 << 20):
        near = pa.array(similarity(batch.column("left"), batch.column("right")) >= SIMILAR)
        yield batch.select(["a", "b"]).filter(near)


def _similar(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Those pairs of text keys whose texts are similar."""
    left = texts.select(F.col("key").alias("a"), F.col("text").alias("left"))
    right = texts.select(F.col("key").alias("b"), F.col("text").alias("right"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "left", "right").mapInArrow(
        _verify, "a bigint, b bigint")


def _in_blocks(rows: DataFrame, name: str) -> DataFrame:
    """The texts of each band in lists of about :data:`BLOCK_BYTES`."""
    counts = rows.groupBy("band").agg(F.ceil((F.sum(F.octet_length("text")) + 1) / BLOCK_BYTES).alias("blocks"))
    return (rows.join(counts, "band").groupBy("band", F.pmod(F.xxhash64("key"), "blocks").alias("block"))
            .agg(F.collect_list(F.struct("component", "text")).alias(name)).drop("block"))


def _compare_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The components that similar texts of two lists link."""
    for batch in batches:
        for strays, others in zip(*(batch.column(name) for name in ("strays", "others")), strict=True):
            own, component = (x.values.field("component").to_numpy() for x in (strays, others))
            row, hashes, weight = shingles(others.values.field("text"))
            known, place = np.unique(hashes, return_inverse=True)
            total = np.bincount(row, weight, len(component))
            stray_row, stray_hashes, stray_weight = shingles(strays.values.field("text"))
            ends = np.searchsorted(stray_row, np.arange(len(own) + 1))
            for i, (start, end) in enumerate(zip(ends[:-1], ends[1:], strict=True)):
                held = np.zeros(len(known))
                _, here, there = np.intersect1d(known, stray_hashes[start:end], assume_unique=True, return_indices=True)
                held[here] = stray_weight[start:end][there]
                shared = np.bincount(row, np.minimum(held[place], weight), len(component))
                near = shared >= SIMILAR * (total + stray_weight[start:end].sum() - shared)
                linked = np.unique(component[near & (shared > 0) & (component != own[i])])
                if len(linked):
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(linked), own[i])), pa.array(linked)],
                                                     names=["a", "b"])


def _links_to_all(strays: DataFrame, placed: DataFrame, texts: DataFrame) -> DataFrame:
    """Links between components from comparing every stray with every text of its bands."""
    affected = placed.join(strays.select("band").distinct(), "band", "left_semi")
    lists = [_in_blocks(x.join(texts, "key"), name) for x, name in ((strays, "strays"), (affected, "others"))]
    return lists[0].join(lists[1], "band").select("strays", "others").mapInArrow(_compare_lists, "a bigint, b bigint")


def _links_to_drawn(strays: DataFrame, placed: DataFrame, texts: DataFrame) -> DataFrame:
    """Links between components from comparing every stray with one text of each of its bands, drawn anew for each."""
    drawn = placed.groupBy("band").agg(F.min_by(F.struct("key", "component"), F.xxhash64("key", "band")).alias("x"))
    pairs = strays.join(drawn, "band").where("component <> x.component").select(
        F.greatest("key", "x.key").alias("a"), F.least("key", "x.key").alias("b")).distinct()
    components = placed.select("key", "component").distinct()
    return _similar(pairs, texts).join(components.toDF("a", "from"), "a").join(components.toDF("b", "to"), "b").select(
        F.col("from").alias("a"), F.col("to").alias("b"))


def _written(rows: DataFrame, purpose: str) -> DataFrame:
    """The same rows, read back from a new folder."""
    path = new_work_dir(rows.sparkSession, purpose)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def group_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Give each text the group of texts that it is linked to by a similarity of 0.8 or more.

    Returns one row per input row: the id column, ``text_key`` (equal for equal texts),
    ``component`` (the lowest text key of the group),
    ``group_id`` (the lowest id in the group; equal for all rows of a group) and
    ``group_size`` (its rows). Equal texts are always of one group, null texts count as
    empty, and null ids take part but do not name a group unless it has no other.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = docs.select(F.col(id_column).alias("id"), F.xxhash64(text).alias("key"), text.alias("text"))
    signed = _written(rows.select("key", "text").mapInArrow(_sign, "key bigint, bands array<bigint>"), "text-bands")
    bands = signed.groupBy("key").agg(F.first("bands").alias("bands"))
    banded = bands.select("key", F.explode("bands").alias("band"))
    # Every text of a band is compared with the band's first one.
    firsts = banded.groupBy("band").agg(F.min("key").alias("b"), F.count(F.lit(1)).alias("texts")).where("texts > 1")
    shared = _written(banded.join(firsts, "band"), "shared-bands")
    texts = rows.select("key", "text").join(shared.select("key").distinct(), "key", "left_semi").dropDuplicates(["key"])
    texts = _written(texts, "band-texts")
    groups = connected_components(_similar(shared.where("key <> b").select(F.col("key").alias("a"), "b").distinct(), texts))
    groups = texts.select("key").join(groups.withColumnRenamed("node", "key"), "key", "left").select(
        "key", F.coalesce("component", "key").alias("component"))

    # A text unlike the first one of its band may still be like others there. It is compared with
    # one text drawn at random in each of its bands, which joins most of what belongs together,
    # and then with every text of its bands. Bands of two texts have nothing left to compare.
    shared = shared.where("texts > 2").select("band", "key", "b")
    for links_of in (_links_to_drawn, _links_to_all):
        groups = _written(groups, "text-groups")
        placed = shared.join(groups, "key")
        first = placed.where("key = b").select("band", F.col("component").alias("first_component"))
        strays = placed.join(first, "band").where("component <> first_component").select("band", "key", "component")
        links = links_of(strays, placed.select("band", "key", "component"), texts)
        merged = connected_components(links).toDF("component", "merged")
        groups = groups.join(merged, "component", "left").select("key", F.coalesce("merged", "component").alias("component"))
    named = (rows.select("id", "key").join(groups, "key", "left")
             .withColumn("component", F.coalesce("component", "key")))
    names = named.groupBy("component").agg(F.min("id").alias("group_id"), F.count(F.lit(1)).alias("group_size"))
    return named.join(names, "component").select(
        F.col("id").alias(id_column), F.col("key").alias("text_key"), "component", "group_id", "group_size")


def drop_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Keep one row of each group of near-duplicates, that of the lowest id. All columns are kept."""
    groups = group_near_duplicates(docs, id_column, text_column).select(
        F.col(id_column).alias("_id"), F.col("text_key").alias("_key"), "component")
    # A row is known by its id and text; rows that repeat both are told apart only here.
    rows = groups.groupBy("_id", "_key", "component").agg(F.count(F.lit(1)).alias("_copies"))
    chosen = rows.groupBy("component").agg(F.min(F.struct(F.col("_id").isNull(), "_id", "_key", "_copies")).alias("_row"))
    chosen = chosen.select("_row._id", "_row._key", "_row._copies")
    # The row travels in one column, so that its own columns may have any name.
    packed = docs.select(F.struct(*(F.col(f"`{name}`") for name in docs.columns)).alias("row"), F.col(id_column).alias("id"),
                         F.xxhash64(F.coalesce(F.col(text_column), F.lit(""))).alias("key"))
    kept = packed.join(chosen, F.col("id").eqNullSafe(F.col("_id")) & (F.col("key") == F.col("_key")))
    repeated = kept.where("_copies > 1").dropDuplicates(["_id", "_key"])
    return kept.where("_copies = 1").unionByName(repeated).select("row.*")
