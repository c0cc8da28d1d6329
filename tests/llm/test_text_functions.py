"""The numpy parts of the corpus operators against plain Python or the public tokenizers."""

from __future__ import annotations

import os
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from emporium.llm import byte_pairs, near_duplicates, phrase_fingerprints, repeated_passages, textbatches
from emporium.llm.suffix_order import suffix_array

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Made up to hold every rule of the split pattern.
ODD_TEXTS = ["", None, " ", "\n", "'", "a'", "'s 's't''s don't I'll we've  'x\n\n a b \t c'd'  ", "x' 'm 12'3 a1b2 \x85z",
             "<|endoftext|> hi", "a" * 3000, "日本語 テキスト🙂🙂  \r\n\r\n  end", "\x1c\x00   x", "  lead and trail  "]


@pytest.fixture(scope="module")
def encoder() -> byte_pairs.PrefixEncoder:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return byte_pairs.PrefixEncoder(byte_pairs.read_ranks(file.read()))


def test_texts_are_encoded_as_by_the_public_library(encoder):
    public = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=encoder.ranks, special_tokens={})
    ids, ends = byte_pairs.BatchEncoder(encoder.encode)(pa.array(ODD_TEXTS))
    for i, text in enumerate(ODD_TEXTS):
        assert ids[ends[i]:ends[i + 1]].tolist() == public.encode_ordinary(text or ""), repr(text)


def test_prefixes_can_be_extended_and_edited(encoder):
    last = encoder.extend([], b"internation")
    assert encoder.extend(list(last), b"internationalisation") == encoder.extend([], b"internationalisation")
    edited, data = encoder.replace(last, b"internation", 5, 7, b"XY")
    assert data == b"interXYtion" and edited == encoder.extend([], data)


def test_suffix_array_equals_sorting():
    random = np.random.default_rng(3)
    for size in range(60):
        for values in (random.integers(0, 3, size), np.tile(random.integers(0, 4, 4), size // 4)):
            assert suffix_array(values).tolist() == sorted(range(len(values)), key=lambda i: values[i:].tolist())


def _multiset(text: str) -> Counter:
    words = re.findall(r"[^\x20\x09-\x0D]+", text.lower())
    return Counter(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else Counter()


def test_similarity_is_weighted_jaccard():
    random = np.random.default_rng(5)
    texts = [" ".join(random.choice(list("abc"), n)) for n in (0, 1, 3, 5, 8, 40, 200, 200)]
    pairs = [(a, b) for a in texts for b in texts]
    found = near_duplicates.similarity(pa.array([a for a, _ in pairs]), pa.array([b for _, b in pairs]))
    for (a, b), value in zip(pairs, found, strict=True):
        left, right = _multiset(a), _multiset(b)
        total = (left | right).total()
        assert value == pytest.approx((left & right).total() / total if total else 0.0)


def test_signatures_agree_as_often_as_texts_are_similar():
    random = np.random.default_rng(9)
    words = [f"w{i}" for i in random.integers(0, 60, 900)]
    other = words[:600] + [f"v{i}" for i in random.integers(0, 60, 300)]
    texts = pa.array([" ".join(words[i:i + 600]) for i in range(0, 40)] + [" ".join(other[i:i + 600]) for i in range(40)])
    signed = near_duplicates.signatures(*near_duplicates.shingles(texts), len(texts))
    agreed = (signed[:40] == signed[40:]).mean()
    exact = near_duplicates.similarity(texts[:40], texts[40:]).mean()
    assert agreed == pytest.approx(exact, abs=0.06)


def test_repeated_starts_equal_brute_force():
    random = np.random.default_rng(1)
    anchor = random.integers(0, 256, repeated_passages.ANCHOR, dtype=np.uint8).tobytes()
    segments, places = [], []
    for _ in range(12):
        left, right = random.integers(0, 73), random.integers(0, 73)
        segments.append(bytes(random.integers(0, 2, left)) + anchor + bytes(random.integers(0, 2, right)))
        segments[-1] = b"\7" * (72 - left) + segments[-1] + b"\7" * (72 - right)
        places.append(72)
    size = repeated_passages.PASSAGE
    counts = Counter(s[i:i + size] for s in segments for i in range(len(s) - size + 1))
    for segment, found in zip(segments, repeated_passages.repeated_starts(segments, places), strict=True):
        assert sorted(found.tolist()) == [i for i in range(len(segment) - size + 1) if counts[segment[i:i + size]] > 1]


def test_equal_phrase_sets_have_equal_fingerprints():
    sets = [["a", "ab", "b"], ["b", "a", "ab"], [], ["x"]]
    found = phrase_fingerprints.signatures(sets)
    assert (found[0] == found[1]).all()
    assert phrase_fingerprints.likeness(found[[0, 2, 0]], found[[1, 2, 3]]).tolist() == [1.0, 1.0, 0.0]


def test_range_hashes_depend_on_the_bytes_alone():
    data = np.frombuffer(b"abcabcab", np.uint8)
    found = textbatches.range_hashes(data, np.array([0, 3, 6, 8]))
    assert found[0] == found[1] != found[2]
