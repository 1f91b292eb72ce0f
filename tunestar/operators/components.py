"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunestar.session import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest id that each linked id can reach.

    ``links`` has columns ``a`` and ``b``, numbers or texts (any direction, repeats and self-links
    allowed).  Returns ``id`` and ``root`` for every id except the roots
    themselves.  Alternates the "large star" and "small star" steps: each hangs
    neighbours under the smallest id near them, until every id hangs directly
    under its root.  A hub's links are grouped by sums before any shuffle and its
    join can be split, so large components need no single task.
    """

    def summary(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    edges = stored(edges, "links")
    before = summary(edges)
    while before[0]:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        # Links point from the larger to the smaller id, so each group holds its smaller neighbours.
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = stored(small.unionByName(least.withColumnRenamed("m", "b")).distinct(), "links")
        after = summary(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("a").alias("id"), F.col("b").alias("root"))
