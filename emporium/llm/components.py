"""Connected components of a table of links, without collecting links anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.session import ensure_checkpoint_dir


def _to_lowest(links: DataFrame) -> DataFrame:
    """Each higher end of a link with the lowest node that it is linked to."""
    return links.groupBy("a").agg(F.min("b").alias("low"))


def _settled(links: DataFrame) -> bool:
    """Whether every node is either linked to one lower node only or to higher nodes only."""
    ends = links.select(F.explode(F.array(F.struct(F.col("a").alias("node"), F.col("b").alias("low")),
                                          F.struct(F.col("b").alias("node"), F.col("b").alias("low")))).alias("end"))
    return ends.groupBy("end.node").agg(F.min("end.low").alias("low"), F.max("end.low").alias("high")).where(
        "low <> high").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """The lowest node of each linked node's component (``node``, ``component``).

    ``links`` has columns ``a`` and ``b``. Two steps alternate until every node is linked
    to the lowest one of its component: a node passes its lowest neighbour to its higher
    neighbours, then to its lower ones. The number of steps grows with the logarithm of
    the longest chain. Minima are formed before the shuffle, so a node with very many
    links is no burden.
    """
    ensure_checkpoint_dir(links.sparkSession)
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = links.distinct().checkpoint()
    while not _settled(links):
        lows = _to_lowest(links).withColumnRenamed("a", "b")
        links = links.join(lows, "b", "left").select("a", F.coalesce("low", "b").alias("b"))
        links = links.join(_to_lowest(links), "a").select(F.explode(F.array(
            F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("x"))
        links = links.select("x.a", "x.b").where("a <> b").distinct().checkpoint()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
