"""Text quality: statistics of odd texts, the isotonic curve, and accuracy on texts that were not learnt from."""

from __future__ import annotations

from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from emporium.llm import quality

# Made-up text: orderly sentences against shouting with symbols.
PLAIN = "the river runs past the old mill and on to a quiet town where people meet on market days".split()
SCHEMA = "doc_id long, text string, quality int, score string, statistics string"


def _texts(count: int, seed: int) -> list[tuple]:
    random = Random(seed)
    rows = []
    for i in range(count):
        good = random.random() < 0.6
        words = [random.choice(PLAIN) + str(random.randrange(50)) * (random.random() < 0.1) for _ in range(random.randrange(20, 90))]
        text = " ".join(words) if good else " ".join(word.upper() + random.choice(["!!", "$$", "##"]) for word in words)
        rows.append((i, text, int(good), "x", "y"))
    return rows


def _statistics(*texts: str | None) -> list[dict[str, float]]:
    return [dict(zip(quality.STATISTICS, row, strict=True)) for row in quality.text_statistics(pa.array(texts, pa.string()))]


def test_statistics_describe_each_text_by_itself():
    first, nothing, null, last = _statistics("One two two\nAA 11 $$", "", None, "same\nsame\nsame")
    assert first["upper"] == pytest.approx(3 / 20) and first["digits"] == first["symbols"] == pytest.approx(2 / 20)
    assert first["distinct_words"] == pytest.approx(5 / 6) and first["same_as_previous"] == pytest.approx(1 / 6)
    assert set(nothing.values()) == {0.0} and nothing == null
    assert last["top_word"] == 1.0 and last["distinct_lines"] == pytest.approx(2 / 3)  # the last line has no break
    assert _statistics("a b c")[0] == _statistics("x" * 50, "a b c")[1]


def test_isotonic_curve_rises_and_keeps_means():
    scores, chances = quality.isotonic(np.array([0.0, 1.0, 2.0, 3.0]), np.array([0, 2, 1, 4]), np.array([4, 4, 4, 4]))
    assert chances.tolist() == [0.0, 3 / 8, 1.0] and scores.tolist() == [0.0, 1.5, 3.0]


def test_unseen_texts_are_told_apart(spark):
    model = quality.fit_quality(quality.add_statistics(spark.createDataFrame(_texts(600, 1), SCHEMA)))
    unseen = quality.score_quality(quality.add_statistics(spark.createDataFrame(_texts(300, 2), SCHEMA)), model)
    right = unseen.agg(F.avg(((F.col("score") >= 0.5).cast("int") == F.col("quality")).cast("double"))).first()[0]
    assert right > 0.98


def test_odd_rows_get_scores(spark):
    odd = [(1, None, None, "x", "y"), (1, "", 1, "x", "y"), (None, "word " * 400_000, 0, "x", "y"), (2, "", 1, "x", "y")]
    docs = quality.add_statistics(spark.createDataFrame(odd, SCHEMA))
    scored = quality.score_quality(docs, quality.fit_quality(docs))
    assert scored.columns == ["doc_id", "text", "quality", "statistics", "score"]
    assert all(0 <= row.score <= 1 for row in scored.collect()) and scored.count() == 4
    one_class = quality.fit_quality(docs.where("quality = 1"))
    assert {row.score for row in quality.score_quality(docs, one_class).collect()} == {1.0}
    nothing = docs.limit(0)
    assert quality.score_quality(nothing, quality.fit_quality(nothing)).count() == 0
