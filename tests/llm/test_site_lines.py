"""Boilerplate lines against counting them page by page."""

from __future__ import annotations

from random import Random

from emporium.llm import site_lines

SCHEMA = "doc_id long, source string, text string, row string, lines string, site int, kept int, _lines string"


def _cleaned(spark, rows: list[tuple], share: float) -> dict[int, str]:
    pages = spark.createDataFrame([(*row, "r", "l", 1, 2, "x") for row in rows], SCHEMA)
    found = site_lines.drop_site_boilerplate(pages, share=share)
    assert found.columns == [*pages.columns, "lines_dropped"]
    return {row.doc_id: row.text for row in found.collect()}


def test_copies_of_an_article_keep_their_text(spark):
    article = "\n".join(f"paragraph {i} of the article" for i in range(8))
    rows = [(i, "site", f"Menu\npage {i}") for i in range(95)] + [(100 + i, "site", article) for i in range(5)]
    cleaned = _cleaned(spark, rows, site_lines.BOILERPLATE_SHARE)
    assert all(cleaned[100 + i] == article for i in range(5)) and cleaned[7] == "page 7"


def test_lines_go_by_their_share_of_different_pages(spark):
    random = Random(2)
    rows = [(i, random.choice(["a", "b", None]), "\n".join(
        f" line {int(random.paretovariate(0.7))}" for _ in range(random.randrange(9)))) for i in range(300)]
    rows += [(1000 + i, "a", "copied\nline 2") for i in range(50)] + [(2000, "a", "long " * 200_000 + "\nline 1")]
    pages: dict[str | None, set[str]] = {}
    for _, site, text in rows:
        pages.setdefault(site, set()).add(text)
    expected = {}
    for doc_id, site, text in rows:
        def common(line: str) -> bool:
            holding = sum(line.strip() in map(str.strip, page.split("\n")) for page in pages[site])
            return line.strip() != "" and holding >= site_lines.MANY_PAGES and holding > 0.1 * len(pages[site])
        expected[doc_id] = "\n".join(line for line in text.split("\n") if not common(line))
    assert _cleaned(spark, rows, 0.1) == expected
