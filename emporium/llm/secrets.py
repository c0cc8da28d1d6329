"""Secret scan: credential patterns, and strings that look drawn at random.

Three patterns find credentials by their form. Beyond those, every long run of
encoding characters is a candidate. Its encoding (base 16, 32, 36, 58, 62 or 64)
is inferred from its characters, and a battery of tests asks whether it looks
random in that alphabet:

* chi-squared: are all characters of the alphabet equally frequent?
* runs: do the upper and lower half of the alphabet alternate as often as by chance?
* serial correlation: is a character independent of the one before it?

A candidate that fails one of them is structured. For one that passes them all,
the number of equal character pairs says how unlikely such an even spread would be
in ordinary writing of the same length. Those probabilities are held to a
false-discovery rate within each length class, so that short strings, which cannot
give much evidence, need more of it when there are many of them.

Everything is a DataFrame expression; no text leaves the JVM.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporium.llm.expressions import bound, computed, running
from emporium.session import new_work_dir

ASSIGN = (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ASSIGN_VALUE = 8
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"
#: Below 16 characters even a string without any equal pair is likelier in ordinary writing than FALSE_DISCOVERIES.
CANDIDATE = r"[A-Za-z0-9+/_-]{16,}"
#: Kinds of spans in the order in which spans of equal start are listed.
KINDS = ("assign", "access", "hex", "random")

BASE_64 = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
BASE_32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
BASE_16 = "0123456789abcdef"
BASE_36 = "0123456789abcdefghijklmnopqrstuvwxyz"
BASE_58 = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"
BASE_62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
#: In ordinary writing, the chance that two letters are equal, and that three are.
EQUAL_PAIR, EQUAL_TRIPLE = 0.067, 0.0058
#: Below this probability a test finds a candidate structured.
STRUCTURED = 0.001
#: Share of findings that may be ordinary writing.
FALSE_DISCOVERIES = 0.01
#: Steps per power of ten in which probabilities are counted.
STEPS = 20


def _upper_tail(z: Column) -> Column:
    """The chance that a standard normal value exceeds ``z``, to about one percent of itself."""
    size = F.abs(z)
    tail = F.exp(-size * size / 2) / math.sqrt(2 * math.pi) / (0.661 * size + 0.339 * F.sqrt(size * size + 5.51))
    return F.when(z >= 0, tail).otherwise(1 - tail)


def find_spans(text: Column, pattern: str) -> Column:
    """All matches from left to right as (start, end, text), in code points, the end exclusive.

    The pieces between the matches and the matches themselves are as long as the
    text, so their running lengths are the positions.
    """
    pieces = F.filter(F.zip_with(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1),
        lambda match, before: F.struct(match.alias("match"), (F.length(before) + F.length(match)).alias("size"))),
        lambda piece: piece["match"].isNotNull())

    def placed(pieces: Column) -> Column:
        ends = running(F.transform(pieces, lambda piece: piece["size"]), lambda a, b: a + b)
        return F.zip_with(pieces, ends, lambda piece, end: F.struct(
            (end - F.length(piece["match"])).alias("start"), end.alias("end"), piece["match"].alias("text")))

    none = F.array().cast("array<struct<start:int,end:int,text:string>>")
    return F.when(text.rlike(pattern), bound(pieces, placed)).otherwise(none)


def without_overlaps(spans: Column, others: Column) -> Column:
    """Those of ``spans`` (start, end, text; apart from each other) that overlap none of ``others`` (start, end).

    Both are put in one order, in which the others that begin before a span ends precede
    it. The span is free if none of them reaches beyond its start.
    """
    def mark(at: str, other: bool) -> Callable[[Column], Column]:
        return lambda x: F.struct(x[at].alias("at"), F.lit(other).alias("other"), x["start"].alias("start"),
                                  x["end"].alias("end"), (F.lit("") if other else x["text"]).alias("text"))

    def free(marks: Column) -> Column:
        reach = running(F.transform(marks, lambda x: F.when(x["other"], x["end"]).otherwise(0)), F.greatest)
        judged = F.zip_with(marks, reach, lambda x, reached: F.struct(
            x["start"].alias("start"), x["end"].alias("end"), x["text"].alias("text"),
            (~x["other"] & (reached <= x["start"])).alias("free")))
        return F.transform(F.filter(judged, lambda x: x["free"]), lambda x: F.struct(x["start"], x["end"], x["text"]))

    marks = F.array_sort(F.concat(F.transform(spans, mark("end", False)), F.transform(others, mark("start", True))))
    return F.when((F.size(spans) > 0) & (F.size(others) > 0), bound(marks, free)).otherwise(spans)


def _battery(text: Column) -> Column:
    """(is it structured, how likely is ordinary writing to spread as evenly) for one candidate."""
    alphabet = (F.when(text.rlike("^[0-9a-fA-F]+$"), F.lit(BASE_16))
                .when(text.rlike("^[A-Z2-7]+$"), F.lit(BASE_32))
                .when(text.rlike("^([a-z0-9]+|[A-Z0-9]+)$"), F.lit(BASE_36))
                .when(text.rlike(f"^[{BASE_58}]+$"), F.lit(BASE_58))
                .when(text.rlike("^[A-Za-z0-9]+$"), F.lit(BASE_62)).otherwise(F.lit(BASE_64)))
    # The URL-safe variant of base 64 writes the last two characters differently.
    plain = F.translate(F.when(alphabet.isin(BASE_16, BASE_36), F.lower(text)).otherwise(text), "-_", "+/")

    def measure(x: Column) -> Column:
        n, k, values = F.length(x["plain"]), F.length(x["alphabet"]), x["values"]
        squares = F.aggregate(F.array_distinct(values), F.lit(0.0), lambda total, value: total + F.pow(
            F.size(F.filter(values, lambda other: other == value)), 2))
        chi = squares * k / n - n
        free = k - 1
        uneven = (F.pow(chi / free, 1 / 3) - (1 - 2 / (9 * free))) / F.sqrt(2 / (9 * free))
        upper = F.size(F.filter(values, lambda value: 2 * value >= k))
        lower = n - upper
        after = F.slice(values, 2, n - 1)
        changes = F.aggregate(F.zip_with(F.slice(values, 1, n - 1), after, lambda a, b: F.when(
            (2 * a >= k) != (2 * b >= k), 1).otherwise(0)), F.lit(0), lambda a, b: a + b)
        twice = 2.0 * upper * lower
        spread = F.sqrt(twice * (twice - n) / (n * n * (n - 1.0)))
        runs = F.when(spread > 0, F.abs(changes - twice / n) / spread).otherwise(99.0)
        mean = F.aggregate(values, F.lit(0.0), lambda a, b: a + b) / n
        square = F.aggregate(values, F.lit(0.0), lambda a, b: a + F.pow(b - mean, 2))
        follow = F.aggregate(F.zip_with(F.slice(values, 1, n - 1), after, lambda a, b: (a - mean) * (b - mean)),
                             F.lit(0.0), lambda a, b: a + b)
        serial = F.when(square > 0, F.abs(follow / square * F.sqrt(n) + 1 / F.sqrt(n))).otherwise(99.0)
        pairs = n * (n - 1.0) / 2
        varied = F.sqrt(pairs * EQUAL_PAIR * (1 - EQUAL_PAIR)
                        + n * (n - 1.0) * (n - 2.0) * (EQUAL_TRIPLE - EQUAL_PAIR ** 2))
        even = (pairs * EQUAL_PAIR - (squares - n) / 2) / varied
        return F.struct(((_upper_tail(uneven) < STRUCTURED) | (2 * _upper_tail(runs) < STRUCTURED)
                         | (2 * _upper_tail(serial) < STRUCTURED)).alias("structured"),
                        _upper_tail(even).alias("chance"))

    values = F.transform(F.split(plain, ""), lambda c: F.instr(alphabet, c) - 1)
    return bound(F.struct(plain.alias("plain"), alphabet.alias("alphabet"), values.alias("values")), measure)


def _of_kind(spans: Column, kind: str) -> Column:
    return F.transform(spans, lambda x: F.struct(
        x["start"].alias("start"), F.lit(KINDS.index(kind)).alias("rank"), x["end"].alias("end")))


def _listed(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(F.array_sort(spans), lambda x: F.concat_ws(
        ":", names[x["rank"]], x["start"].cast("string"), x["end"].cast("string"))), ",")


def scan_secrets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Find secrets in every whole text.

    Returns one row per input row: the id column, ``n_assign``, ``n_access``,
    ``n_hex`` and ``n_random``, ``base_spans`` (those of the three patterns) and
    ``spans`` (all), as ``kind:start:end`` in order of start, joined by commas. Random
    strings that overlap a pattern's match are not repeated. Null texts count as
    empty; repeated rows and null ids are kept as they are.
    """
    text = F.col("text")
    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    assigned = F.filter(find_spans(text, ASSIGN), lambda x: F.length(
        F.regexp_extract(x["text"], ASSIGN, 1)) >= ASSIGN_VALUE)
    found = rows.select("id", computed(
        assign=_of_kind(assigned, "assign"), access=_of_kind(find_spans(text, ACCESS), "access"),
        hex=_of_kind(find_spans(text, HEX), "hex"), candidates=find_spans(text, CANDIDATE)))
    base = F.concat("assign", "access", "hex")
    tested = F.transform(without_overlaps(F.col("candidates"), F.col("base")), lambda x: F.struct(
        x["start"].alias("start"), x["end"].alias("end"), _battery(x["text"]).alias("tests")))
    spans = found.withColumn("base", base).withColumn("candidates", tested)
    # The texts are scanned once: what they hold is written, then judged.
    path = new_work_dir(docs.sparkSession, "secret-spans")
    spans.write.parquet(path)
    spans = docs.sparkSession.read.parquet(path)

    def length_class(x: Column) -> Column:
        """Two classes for each doubling, so that long strings are not held to the evidence of short ones."""
        return F.floor(2 * F.log2((x["end"] - x["start"]).cast("double"))).cast("int")

    def step(x: Column) -> Column:
        """The probability's power of ten, rounded up, so that no candidate gains by it."""
        return F.floor(-F.log10(F.greatest(x["tests"]["chance"], F.lit(1e-300))) * STEPS).cast("int")

    counts = (spans.select(F.explode("candidates").alias("x"))
              .groupBy(length_class(F.col("x")).alias("class"),
                       F.when(F.col("x.tests.structured"), -1).otherwise(step(F.col("x"))).alias("step"))
              .agg(F.count(F.lit(1)).alias("n")))
    # At most a few thousand rows for each length class, whatever the number of texts.
    in_class = Window.partitionBy("class")
    ranked = counts.select("class", "step", F.sum("n").over(in_class).alias("all"), F.sum("n").over(
        in_class.orderBy(F.desc("step"))).alias("rank"))
    limits = (ranked.where((F.col("step") >= 0) & (F.pow(F.lit(10.0), -F.col("step") / STEPS)
                                                   <= FALSE_DISCOVERIES * F.col("rank") / F.col("all")))
              .groupBy("class").agg(F.min("step").alias("step")))
    # One number for each length class.
    steps = {row["class"]: row["step"] for row in limits.collect()}
    least = F.create_map(*(F.lit(x) for pair in steps.items() for x in pair)) if steps else F.lit(None).cast("map<int,int>")
    random = F.filter("candidates", lambda x: ~x["tests"]["structured"] & F.coalesce(
        step(x) >= F.try_element_at(least, length_class(x)), F.lit(False)))
    judged = spans.withColumn("random", _of_kind(random, "random"))
    return judged.select(
        F.col("id").alias(id_column), *(F.size(kind).cast("long").alias(f"n_{kind}") for kind in KINDS),
        _listed(F.col("base")).alias("base_spans"), _listed(F.concat("base", "random")).alias("spans"))
