"""Byte-level BPE encoding and decoding by dynamic programming over prefixes.

For a fixed list of merges, every prefix of a byte string has exactly one BPE
encoding, and so exactly one last token. :class:`PrefixEncoder` stores that last
token for each prefix. The encoding of the whole string is read off backwards:
take the last token, go to the prefix before it, repeat. Appending bytes only
adds entries, and after an edit all entries before the edit stay valid.

A token may end a prefix if it and the last token of the shorter prefix can stand
side by side, that is, if merging their bytes from scratch never joins anything
across their border. That is decided from the two tokens alone by undoing their
merges, latest first, and is remembered for each pair.
"""

from __future__ import annotations

import base64
import hashlib
from array import array
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.llm.textbatches import binary_rows, joined_bytes, pre_tokens, text_slices

#: Distinct pre-tokens that one Python worker remembers before it starts anew.
REMEMBERED = 400_000


def read_ranks(text: bytes) -> dict[bytes, int]:
    """The ranks of a .tiktoken file: a base64 token and its rank on each line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, text.splitlines()) if token}


class PrefixEncoder:
    """Encodes byte strings by ranks; see the module's docstring."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.longest = max(map(len, ranks), default=1)
        self.bytes_of = {rank: token for token, rank in ranks.items()}
        self.halves: dict[int, tuple[int, int]] = {}
        self.fits: dict[tuple[int, int], bool] = {}
        for token, rank in sorted(ranks.items(), key=lambda x: x[1]):
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if (left is not None and right is not None and left < rank and right < rank
                        and self._side_by_side(left, right, rank)):
                    self.halves[rank] = (left, right)
                    break

    def _side_by_side(self, left: int, right: int, before: int) -> bool:
        """Whether no merge of a rank under ``before`` joins bytes of both tokens."""
        while True:
            joined = self.ranks.get(self.bytes_of[left] + self.bytes_of[right])
            if joined is not None and joined < before:
                return False
            # Of equal ranks the leftmost merge comes first: a merge across the border
            # precedes one within the right token, and follows one within the left token.
            inner_left, inner_right = self.halves.get(left), self.halves.get(right)
            if inner_left and (not inner_right or left > right):
                before, left = left, inner_left[1]
            elif inner_right:
                before, right = right + 1, inner_right[0]
            else:
                return True

    def extend(self, last: list[int], data: bytes) -> list[int]:
        """Add to ``last`` the last tokens of those prefixes of ``data`` that it does not have yet."""
        ranks, fits, bytes_of = self.ranks, self.fits, self.bytes_of
        for end in range(len(last) + 1, len(data) + 1):
            for start in range(max(0, end - self.longest), end):
                token = ranks.get(data[start:end])
                if token is None:
                    continue
                if not start:
                    if end == 1 or token in self.halves:
                        break
                    continue
                pair = (last[start - 1], token)
                fit = fits.get(pair)
                if fit is None:
                    fit = fits[pair] = ((len(bytes_of[token]) == 1 or token in self.halves)
                                        and self._side_by_side(*pair, len(ranks) + 1))
                if fit:
                    break
            last.append(token)
        return last

    def replace(self, last: list[int], data: bytes, start: int, stop: int, new: bytes) -> tuple[list[int], bytes]:
        """Put ``new`` in place of ``data[start:stop]``; entries before ``start`` are kept."""
        data = data[:start] + new + data[stop:]
        return self.extend(last[:start], data), data

    def tokens(self, last: list[int]) -> list[int]:
        """The encoding of the whole string, given the last token of each prefix."""
        found, end = [], len(last)
        while end:
            found.append(last[end - 1])
            end -= len(self.bytes_of[found[-1]])
        return found[::-1]

    def encode(self, pieces: list[bytes]) -> list[list[int]]:
        """The ids of each pre-token. In sorted order each one keeps the entries of the prefix it shares."""
        found: list[list[int]] = [[]] * len(pieces)
        before, last = b"", []
        for i in sorted(range(len(pieces)), key=pieces.__getitem__):
            piece = pieces[i]
            whole = self.ranks.get(piece)
            if whole is not None:
                found[i] = [whole]
                continue
            same = 0
            for a, b in zip(before, piece):
                if a != b:
                    break
                same += 1
            del last[same:]
            before, found[i] = piece, self.tokens(self.extend(last, piece))
        return found


class BatchEncoder:
    """Encodes whole texts: each distinct pre-token once, then every text by looking them up."""

    def __init__(self, encode_all: Callable[[list[bytes]], list[list[int]]]):
        self.encode_all = encode_all
        self.known: dict[bytes, bytes] = {}

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all rows in one array, and where each row's ids begin (with the end appended)."""
        data, rows = joined_bytes(texts)
        starts = pre_tokens(data, rows)
        pieces = binary_rows(data, starts).dictionary_encode()
        distinct = pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.known) > REMEMBERED:
            self.known.clear()
        fresh = [piece for piece in distinct if piece not in self.known]
        for piece, ids in zip(fresh, self.encode_all(fresh), strict=True):
            self.known[piece] = array("I", ids).tobytes()
        packed = pa.array([self.known[piece] for piece in distinct], pa.large_binary())
        ids, ends = joined_rows(packed.take(pieces.indices), np.searchsorted(starts, rows))
        return ids.view(np.uint32), ends // 4


@cache
def _encoder(ranks: bytes) -> tuple[BatchEncoder, pa.Array]:
    """One encoder for each Python worker, and the bytes of each id."""
    encoder = PrefixEncoder(read_ranks(ranks))
    table = pa.array([encoder.bytes_of.get(i, b"") for i in range(max(encoder.bytes_of) + 1)], pa.large_binary())
    return BatchEncoder(encoder.encode), table


def encode_texts(docs: DataFrame, ranks_path: str, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """Encode every whole text, decode the ids again, and return ids and both checksums.

    Returns one row per input row: the id column, ``token_ids`` (array of long),
    ``n_tokens``, ``ids_sha256`` (over the ids as little-endian unsigned 32-bit
    integers) and ``decoded_sha256`` (over the decoded bytes). Null and empty texts
    have no tokens. Repeated rows and null ids are kept as they are. Other columns
    are not read.
    """
    broadcast = docs.sparkSession.sparkContext.broadcast(read_file(docs.sparkSession, ranks_path))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, table = _encoder(broadcast.value)
        for batch in text_slices(batches):
            ids, ends = encoder(batch.column("text"))
            decoded, limits = joined_rows(table.take(pa.array(ids)), ends)
            yield pa.RecordBatch.from_arrays([
                batch.column(0),
                pa.LargeListArray.from_arrays(pa.array(ends), pa.array(ids.astype(np.int64))).cast(pa.list_(pa.int64())),
                pa.array(np.diff(ends)),
                pa.array(checksums(ids.astype("<u4"), ends)),
                pa.array(checksums(decoded, limits)),
            ], names=["id", "token_ids", "n_tokens", "ids_sha256", "decoded_sha256"])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    found = rows.mapInArrow(encode, f"id {kind}, token_ids array<bigint>, n_tokens bigint, "
                                    "ids_sha256 string, decoded_sha256 string")
    return found.withColumnRenamed("id", id_column)


def joined_rows(tokens: pa.Array, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of consecutive tokens, and where those of each row begin (with the end appended)."""
    if not len(tokens):
        return np.zeros(0, np.uint8), np.zeros(len(ends), np.int64)
    at = np.frombuffer(tokens.buffers()[1], np.int64)[:len(tokens) + 1]
    return np.frombuffer(tokens.buffers()[2], np.uint8)[:at[-1]], at[ends]


def checksums(values: np.ndarray, ends: np.ndarray) -> list[str]:
    """The SHA-256 of each row's part of ``values``."""
    return [hashlib.sha256(values[a:b]).hexdigest() for a, b in zip(ends[:-1], ends[1:], strict=True)]


def read_file(spark: SparkSession, path: str) -> bytes:
    """The bytes of one small file, such as a vocabulary, in any store that Spark reads."""
    return bytes(spark.read.format("binaryFile").load(path).select("content").head()[0])
