"""Removes lines that many pages of one site share, such as menus and footers.

For each site, the pages that hold a line are counted and divided by the site's
pages. Lines above a share are boilerplate there, while the same line stays where it
is rare. On a few pages a high share can be chance, so there its lower confidence bound
must exceed the limit. Copies of one page say nothing about the site, so equal texts
count as one page everywhere. A site cannot have many of them: every such line is on a fixed share of its
pages, so their number is at most the site's mean number of lines a page divided by
that share. They are therefore gathered into one short list for each site.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.session import new_work_dir

#: Share of a site's pages above which a line is boilerplate.
BOILERPLATE_SHARE = 0.02
#: Different pages that must hold a line, whatever the share, before it counts as boilerplate.
LEAST_PAGES = 2
#: Pages from which on the share itself decides, and not its lower confidence bound.
MANY_PAGES = 5
#: Standard errors between a share and its lower confidence bound.
ERRORS = 1.96


def _key(line: Column) -> Column:
    """Lines that differ only in surrounding blanks are equal."""
    return F.xxhash64(F.trim(line))


def _lower_bound(holding: Column, pages: Column) -> Column:
    """The lower end of Wilson's interval for the share ``holding / pages``."""
    ratio, square = holding / pages, ERRORS ** 2
    return (ratio + square / (2 * pages) - ERRORS * F.sqrt(
        ratio * (1 - ratio) / pages + square / (4 * pages * pages))) / (1 + square / pages)


def boilerplate_lines(pages: DataFrame, site_column: str, text_column: str,
                      share: float = BOILERPLATE_SHARE, least_pages: int = LEAST_PAGES) -> DataFrame:
    """For each site, the hashes of its boilerplate lines (``site``, ``lines``). Null is a site of its own."""
    lines = F.filter(F.split(F.col(text_column), "\n"), lambda line: F.trim(line) != "")
    rows = pages.select(F.col(site_column).alias("site"), F.array_distinct(F.transform(lines, _key)).alias("lines"),
                        F.xxhash64(text_column).alias("page")).dropDuplicates(["site", "page"])
    totals = rows.groupBy("site").agg(F.count(F.lit(1)).alias("pages"))
    holding = rows.select("site", F.explode("lines").alias("line")).groupBy("site", "line").agg(
        F.count(F.lit(1)).alias("holding")).where(F.col("holding") >= least_pages)
    certain = (F.col("holding") >= MANY_PAGES) | (_lower_bound(F.col("holding"), F.col("pages")) > share)
    return (holding.join(totals.withColumnRenamed("site", "of"), F.col("site").eqNullSafe(F.col("of")))
            .where((F.col("holding") > share * F.col("pages")) & certain)
            .groupBy("site").agg(F.collect_set("line").alias("lines")))


def drop_site_boilerplate(pages: DataFrame, site_column: str = "source", text_column: str = "text",
                          share: float = BOILERPLATE_SHARE, least_pages: int = LEAST_PAGES) -> DataFrame:
    """Take boilerplate lines out of every text; all rows and columns are kept.

    A line goes if over ``share`` of the different pages of its site, and at least
    ``least_pages`` of them, hold it; see the module's text for small sites. Empty lines
    stay, null texts stay null, and a text that was all boilerplate becomes empty. Adds
    ``lines_dropped``; an existing column of that name is replaced.
    """
    path = new_work_dir(pages.sparkSession, "site-lines")
    boilerplate_lines(pages, site_column, text_column, share, least_pages).write.parquet(path)
    # Read from a file, so that Spark knows its size and broadcasts it only if it is small.
    known = pages.sparkSession.read.parquet(path)
    names = [name for name in pages.columns if name != "lines_dropped"]
    # The row travels in one column, so that its own columns may have any name.
    text, lines = F.col("row")[text_column], F.split(F.col("row")[text_column], "\n")
    kept = F.filter(lines, lambda line: (F.trim(line) == "") | ~F.array_contains("lines", _key(line)))
    judged = (pages.select(F.struct(*(F.col(f"`{name}`") for name in names)).alias("row"))
              .join(known, F.col("row")[site_column].eqNullSafe(F.col("site")), "left")
              .withColumn("kept", F.when(F.col("lines").isNotNull(), kept))
              .withColumn("dropped", F.coalesce(F.size(lines) - F.size("kept"), F.lit(0))))
    cleaned = F.when(F.col("dropped") > 0, F.array_join("kept", "\n")).otherwise(text)
    return judged.select(*((cleaned if name == text_column else F.col("row")[name]).alias(name) for name in names),
                         F.col("dropped").alias("lines_dropped"))
