"""Finds benchmark items in a corpus, also with other numbers, names and units.

Texts and items are canonicalised into templates: every number, name and unit of
measure becomes a placeholder of its type, all else is lower-cased and stripped of
punctuation. Windows of :data:`WINDOW` template words are hashed and joined, which
gives every place where a text holds a window of an item. Places that lie as in the
item are one copy of it. For each copy, the share of the item's windows is counted, and
the slots are checked: if the text is the item with other parameters, each value of the
item became one value everywhere in the copy. Windows that hold the item's own values
count in any case. An item shorter than a window is one window as a whole.

Everything is a DataFrame expression; no text leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.llm.expressions import bound, computed

WINDOW = 8
#: Words that must not be placeholders; windows with fewer are compared with their values.
LITERAL_WORDS = 4
#: Share of an item's windows that makes a text contaminated, and consecutive words that do so whatever their share.
LEAST_SHARE, PASSAGE = 0.25, 25

NUMBER, NAME, UNIT = "<number>", "<name>", "<unit>"
PLACEHOLDERS = (NUMBER, NAME, UNIT)
UNITS = ("percent", "mm", "cm", "m", "km", "inch", "inches", "feet", "ft", "yards", "miles", "mg", "g", "kg", "lb",
         "lbs", "pounds", "ounces", "tons", "ml", "l", "litres", "liters", "gallons", "seconds", "minutes", "hours",
         "days", "weeks", "months", "years", "dollars", "euros", "cents", "mph", "kmh", "degrees", "meters", "metres",
         "kilometers", "kilometres", "grams", "kilograms")
UNIT_PATTERN = rf"(?<=[0-9]|[0-9]\s)(?:{'|'.join(UNITS)})(?![\p{{L}}\p{{N}}])"
#: Any capitalised word: one that begins a sentence may be a name, and if it is not, it is the same in a copy.
NAME_PATTERN = r"(?<![\p{L}\p{N}])[A-Z][\p{L}'-]*"
NUMBER_PATTERN = r"[0-9]+(?:[.,:/][0-9]+)*"
#: Control characters around a slot's value; which of them are next to each other tells its type.
SLOT = "\x01$1\x02$2\x03$3\x04"


def split_words(text: Column) -> Column:
    """The words of a text in lower case and without punctuation; slots are one word each, with their value."""
    marked = F.regexp_replace(text, f"({UNIT_PATTERN})|({NAME_PATTERN})|({NUMBER_PATTERN})", SLOT)
    return F.regexp_extract_all(F.lower(marked), F.lit(r"\x01[^\x01\x04]*\x04|[\p{L}\p{N}]+"), F.lit(0))


def is_slot(word: Column) -> Column:
    """Whether a word of :func:`split_words` is a number, a name or a unit."""
    return word.startswith("\x01")


def template(words: Column) -> Column:
    """The same words with a placeholder for each slot."""
    return F.transform(words, lambda word: F.when(~is_slot(word), word).when(word.startswith("\x01\x02\x03"), NUMBER)
                       .when(word.startswith("\x01\x02"), NAME).otherwise(UNIT))


def window_hashes(words: Column, size: int) -> Column:
    """The position and a hash of each window of ``size`` words."""
    return bound(words, lambda known: F.when(F.size(known) >= size, F.transform(
        F.sequence(F.lit(0), F.size(known) - size), lambda i: F.struct(
            i.alias("in_text"), F.xxhash64(F.slice(known, i + 1, size)).alias("hash")))
        ).otherwise(F.array().cast("array<struct<in_text:int,hash:bigint>>")))


def _judge_copy(places: Column, begin: Column, item_words: Column, words: Column) -> Column:
    """(windows found, is a passage among them, changed slots) of the copy whose first word would be the text's word ``begin``.

    Each window is taken where it lies nearest to its place in the copy.
    """
    near = F.array_sort(F.transform(places, lambda x: F.struct(
        x["in_item"].alias("in_item"), F.abs(x["in_text"] - x["in_item"] - begin).alias("off"),
        x["in_text"].alias("in_text"))))
    chosen = bound(near, lambda known: F.filter(known, lambda x, i: (i == 0) | (
        F.get(known, i - 1)["in_item"] != x["in_item"])))
    valued = F.transform(chosen, lambda x: F.struct(x["in_item"].alias("in_item"), x["in_text"].alias("in_text"), F.filter(
        F.arrays_zip(F.slice(item_words, x["in_item"] + 1, WINDOW).alias("item"),
                     F.slice(words, x["in_text"] + 1, WINDOW).alias("text")), lambda pair: is_slot(pair["item"])).alias("pairs")))
    further = PASSAGE - WINDOW

    def has_passage(windows: Column) -> Column:
        return F.exists(F.transform(windows, lambda x, i: bound(F.get(windows, i + further), lambda last: (
            last["in_item"] - x["in_item"] == further) & (last["in_text"] - x["in_text"] == further))),
            lambda whole: F.coalesce(whole, F.lit(False)))

    def judge(windows: Column) -> Column:
        own = F.filter(windows, lambda x: (F.size(x["pairs"]) > 0) & F.forall(
            x["pairs"], lambda pair: pair["item"] == pair["text"]))
        pairs = F.array_distinct(F.flatten(F.transform(windows, lambda x: x["pairs"])))
        def result(known: Column) -> Column:
            # A value that became several others counts against the copy, as far as its windows changed at all.
            values = F.size(F.array_distinct(F.transform(known, lambda pair: pair["item"])))
            kept = F.when(F.size(known) > 0, F.floor(F.size(windows) * values / F.size(known))).otherwise(F.size(windows))
            return F.struct(
                F.greatest(kept.cast("int"), F.size(own)).alias("found"),
                has_passage(F.when(values == F.size(known), windows).otherwise(own)).alias("passage"),
                F.size(F.filter(known, lambda pair: pair["item"] != pair["text"])).alias("changed"))

        return bound(pairs, result)

    return bound(valued, judge)


def _leaking_copies(docs: DataFrame, items: DataFrame, id_column: str, text_column: str, item_column: str,
                    item_text_column: str) -> DataFrame:
    """Every copy of an item that makes its text contaminated, with the text's id and hash."""
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).where(
        F.col("text").isNotNull()).withColumn("text_key", F.xxhash64("text"))
    indexed = items.where(F.col(item_text_column).isNotNull()).select(
        F.col(item_column).alias("item"), F.xxhash64(item_text_column).alias("item_key"),
        computed(item_words=split_words(F.col(item_text_column)))).distinct()
    indexed = indexed.where(F.size("item_words") > 0)
    at, size = F.col("in_item") + 1, F.least(F.size("item_words"), F.lit(WINDOW))
    index = (indexed.select("item_key", "item_words", size.alias("size"), computed(forms=template(F.col("item_words"))))
             .withColumn("in_item", F.explode(F.sequence(F.lit(0), F.size("item_words") - F.col("size"))))
             .withColumn("valued", F.size(F.filter(F.slice("forms", at, F.col("size")), lambda word: ~word.isin(
                 *PLACEHOLDERS))) < LITERAL_WORDS)
             .select("item_key", F.size("item_words").alias("length"), "size", "valued", "in_item", F.xxhash64(F.slice(
                 F.when(F.col("valued"), F.col("item_words")).otherwise(F.col("forms")), at, F.col("size"))).alias("hash"))
             .distinct())
    # At most two kinds of windows for each size; texts are probed for those that the items have.
    kinds = index.select("size", "valued").distinct().collect() or [(WINDOW, False)]
    probes = (rows.select("id", "text_key", computed(words=split_words(F.col("text"))))
              .select("id", "text_key", "words", computed(forms=template(F.col("words"))))
              .select("id", "text_key", F.inline(F.concat(*(
                  window_hashes(F.col("words" if valued else "forms"), size) for size, valued in kinds)))))
    # A copy's windows lie within an item's length of its begin, so each stretch of that length is judged with
    # its neighbours, however often a text holds the item.
    stretch = F.floor((F.col("in_text") - F.col("in_item")) / F.col("length")).cast("int")
    pair = ["id", "text_key", "item_key"]
    places = (probes.join(index, "hash")
              .select(*pair, "length", "in_item", "in_text",
                      F.explode(F.array(stretch - 1, stretch, stretch + 1)).alias("stretch"))
              .groupBy(*pair, "length", "stretch").agg(F.collect_set(F.struct("in_item", "in_text")).alias("places"))
              .select(*pair, "places", F.array_distinct(F.filter(
                  F.transform("places", lambda x: x["in_text"] - x["in_item"]),
                  lambda begin: F.floor(begin / F.col("length")) == F.col("stretch"))).alias("begins"))
              .where(F.size("begins") > 0)
              .groupBy(*pair).agg(F.collect_list(F.struct("places", "begins")).alias("stretches"))
              .withColumnsRenamed({"id": "pair_id", "text_key": "pair_key"}))

    # From here on only texts that share a window with an item are read.
    held = (rows.join(places, (F.col("text_key") == F.col("pair_key")) & F.col("id").eqNullSafe(F.col("pair_id")))
            .join(indexed, "item_key")
            .select("id", "text_key", "item", "item_words", "stretches", computed(words=split_words(F.col("text")))))
    copies = F.flatten(F.transform("stretches", lambda x: F.transform(x["begins"], lambda begin: _judge_copy(
        x["places"], begin, F.col("item_words"), F.col("words")))))
    windows = F.greatest(F.size("item_words") - WINDOW + 1, F.lit(1))
    return (held.select("id", "text_key", "item", windows.alias("windows"), F.explode(copies).alias("copy"))
            .select("id", "text_key", "item", "windows", "copy.found", "copy.passage",
                    (F.col("copy.found") / F.col("windows")).alias("share"), F.col("copy.changed").alias("changed_slots"))
            .where((F.col("share") >= LEAST_SHARE) | F.col("passage")))


def find_leaks(docs: DataFrame, items: DataFrame, id_column: str = "doc_id", text_column: str = "text",
               item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """The benchmark items that each text holds.

    Returns one row for each contaminated text and item: the id column, the item
    column, ``windows`` (of the item), ``found`` (of them in the text's best copy),
    ``share`` and ``changed_slots`` (values that differ from the item's). Items of any
    length are found, so one of a single common word is in many texts. Null texts hold
    nothing; rows of equal id, null ids included, are judged one by one and reported once.
    """
    copies = _leaking_copies(docs, items, id_column, text_column, item_column, item_text_column)
    best = F.max(F.struct("share", (-F.col("changed_slots")).alias("kept_slots"), "windows", "found"))
    return (copies.groupBy("id", "item").agg(best.alias("best"))
            .select(F.col("id").alias(id_column), F.col("item").alias(item_column), "best.windows", "best.found",
                    "best.share", (-F.col("best.kept_slots")).alias("changed_slots")))


def drop_leaks(docs: DataFrame, items: DataFrame, id_column: str = "doc_id", text_column: str = "text",
               item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """The rows whose own text holds no benchmark item, whatever other rows of the same id or without one hold."""
    leaks = _leaking_copies(docs, items, id_column, text_column, item_column, item_text_column).select(
        F.col("id").alias("leaked"), F.col("text_key").alias("leaked_key")).distinct()
    # Columns are taken from their tables, so that those of the documents may have any name.
    return docs.join(leaks, docs[id_column].eqNullSafe(leaks["leaked"])
                     & (F.xxhash64(docs[text_column]) == leaks["leaked_key"]), "left_anti")
