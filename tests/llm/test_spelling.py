"""Spelling variants against comparing every word with every other."""

from __future__ import annotations

from random import Random

from emporium.llm import spelling


def _one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def _words() -> dict[str, int]:
    random = Random(3)
    words = {"a": 9, "é": 4, "ab": 9, "ba": 2, "aaaa": 64, "aaaaa": 16, "aaaaaa": 8, "aaaaaaa": 4, "aaaaaaaa": 2}
    while len(words) < 700:
        word = "".join(random.choice("abéñst") for _ in range(random.randrange(3, 9)))
        words[word] = random.choice([1, 2, 3, 4, 8, 30, 1000])
    return words


def test_forms_and_roots_equal_brute_force(spark):
    words = _words()
    near = {a: [b for b in words if _one_edit(a, b)] for a in words}
    best = {a: min(found, key=lambda b: (-words[b], b)) for a, found in near.items() if found}
    form = {a: b for a, b in best.items() if words[b] >= 2 * words[a]}

    def root(word: str) -> str:
        return root(form[word]) if word in form else word

    rows = spelling.group_variants(spark.createDataFrame(list(words.items()), "word string, n long")).collect()
    assert len(rows) == len(words)
    for row in rows:
        assert (row.n, row.n_near, row.form, row.form_n, row.root) == (
            words[row.word], len(near[row.word]), form.get(row.word), words.get(form.get(row.word)), root(row.word))


def test_runs_and_counts_of_odd_texts(spark):
    rows = [(1, "Straße ÉTÉ ×x, don't"), (1, None), (None, "straße"), (2, ""), (3, "straße " * 300_000)]
    docs = spark.createDataFrame([(i, text, "x", 1) for i, text in rows], "doc_id long, text string, run string, n int")
    runs = spelling.letter_runs(docs)
    assert {row.run for row in runs.distinct().collect()} >= {"straße", "ÉtÉ", "×x", "don", "t"}
    counted = {row.word: row.n for row in spelling.count_words(runs).collect()}
    assert counted == {"straße": 300_002}
    assert spelling.letter_runs(docs, least=6).where("id is null").count() == 1


def test_no_words(spark):
    assert spelling.group_variants(spark.createDataFrame([], "word string, n long")).count() == 0


def test_signatures_are_not_sent_to_all_tasks(spark, workdir):
    words = spark.createDataFrame([("house", 9), ("hose", 3)], "word string, n long")
    words.write.parquet(f"{workdir}/words")
    plan = spelling.near_words(spark.read.parquet(f"{workdir}/words"))._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
