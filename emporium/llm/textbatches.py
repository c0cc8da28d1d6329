"""Vectorised splitting of text columns inside Arrow batches.

The functions here work on slices of a few megabytes of text, so that a task's
memory depends on the slice size and on its longest single text, not on how
many rows Spark puts into one Arrow batch.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20

LETTER, NUMBER, SPACE, OTHER = 1, 2, 3, 4
#: Code points with the Unicode property White_Space.
WHITE_SPACE = (*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
               0x2028, 0x2029, 0x202F, 0x205F, 0x3000)
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text",
                limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each piece holds about ``limit`` bytes of ``column`` (one row at least)."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        group = np.cumsum(sizes.to_numpy(zero_copy_only=False).astype(np.int64)) // limit
        cuts = np.flatnonzero(np.diff(group)) + 1
        for start, stop in zip([0, *cuts], [*cuts, batch.num_rows], strict=True):
            yield batch.slice(start, stop - start)


def joined_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column in one array, and each row's start (with the end appended). Null counts as empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    ends = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    whole = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[ends[0]:ends[-1]], ends - ends[0]


def binary_rows(data: np.ndarray, starts: np.ndarray, kind: pa.DataType | None = None) -> pa.Array:
    """An Arrow column of the consecutive byte ranges that begin at ``starts`` (with the end appended)."""
    return pa.Array.from_buffers(kind or pa.large_binary(), len(starts) - 1,
                                 [None, pa.py_buffer(np.ascontiguousarray(starts, dtype=np.int64)),
                                  pa.py_buffer(np.ascontiguousarray(data))])


@cache
def character_classes() -> np.ndarray:
    """For each code point: letter, number, white space or other."""
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(sys.maxunicode + 1)),
                        dtype=np.uint8, count=sys.maxunicode + 1)
    table[list(WHITE_SPACE)] = SPACE
    return table


def pre_tokens(data: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Byte starts (with the end appended) of the pre-tokens of byte-level BPE, in every row at once.

    They are the matches of
    ``'s|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+``,
    found by comparing neighbouring characters: a run of one class is a pre-token
    and takes one blank before it; of longer white space the last character
    stands alone or goes to the next run.
    """
    points = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), dtype=np.uint32)
    if not len(points):
        return np.zeros(1, np.int64)
    at = np.zeros(len(points) + 1, np.int64)
    np.cumsum(1 + (points >= 0x80) + (points >= 0x800) + (points >= 0x10000), out=at[1:])
    kind = character_classes()[points]
    first = np.zeros(len(points) + 1, bool)
    first[np.searchsorted(at, rows)] = True
    last = first[1:]
    first = first[:-1]
    space, blank = kind == SPACE, points == 0x20
    begins = first.copy()
    changed = kind[1:] != kind[:-1]
    begins[1:] |= changed & ~blank[:-1]
    followed = np.zeros(len(points), bool)
    followed[:-1] = ~space[1:] & ~last[:-1]
    begins |= space & followed
    begins[1:] |= space[1:] & changed
    for i in np.flatnonzero(points == 0x27):
        if not first[i] and (blank[i - 1] or kind[i - 1] == OTHER):
            continue
        after = points[i + 1:i + 3]
        for letters in CONTRACTIONS:
            n = len(letters)
            if "".join(map(chr, after[:n])) == letters and not first[i + 1:i + 1 + n].any():
                begins[i + 1:i + 1 + n] = False
                if i + 1 + n < len(points):
                    begins[i + 1 + n] = True
                break
    return np.append(at[:-1][begins], at[-1])


def words(data: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words between ASCII white space, in every row at once.

    Returns the bytes without white space, each word's start in them (with the end
    appended), and how many words precede each row (with the total appended).
    """
    white = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    begins = ~white
    opens = np.zeros(len(data) + 1, bool)
    opens[rows] = True
    begins[1:] &= white[:-1] | opens[1:-1]
    starts = np.flatnonzero(begins)
    letters = np.zeros(len(data) + 1, np.int64)
    np.cumsum(~white, out=letters[1:])
    return data[~white], np.append(letters[starts], letters[-1]), np.searchsorted(starts, rows)


def lower_case(data: np.ndarray) -> np.ndarray:
    """The bytes with A to Z in lower case."""
    return data + np.uint8(32) * ((data >= 0x41) & (data <= 0x5A))


#: An odd multiplier and, for each byte value, a random 64-bit number.
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
BYTE_VALUES = np.random.Generator(np.random.PCG64(20240229)).integers(1, 2**64, 256, dtype=np.uint64)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, so that any of their bits can be used."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def range_hashes(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each consecutive byte range that begins at ``starts`` (with the end appended).

    The hash is a polynomial in :data:`MULTIPLIER`, taken from running sums over all
    the data at once, and depends only on the bytes of the range.
    """
    if len(starts) < 2:
        return np.zeros(0, np.uint64)
    inverse = np.uint64(pow(int(MULTIPLIER), -1, 2**64))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * np.cumprod(np.full(len(data), MULTIPLIER)), out=sums[1:])
    back = np.cumprod(np.append(np.uint64(1), np.full(len(data), inverse)))
    return mixed((sums[starts[1:]] - sums[starts[:-1]]) * back[starts[:-1]] + np.diff(starts).astype(np.uint64))
