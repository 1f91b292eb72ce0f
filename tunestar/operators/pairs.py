"""Pairs of items that occur together within groups, without one task per group.

A group (a session) of k items has k(k-1)/2 pairs.  Groups are split into
B = ceil(k / cell_items) buckets by item hash, and the pairs between buckets p
and q (p <= q) are formed in their own cell (group, p, q): every item row is
copied to the B cells of its bucket, so each unordered pair is formed exactly
once and the largest cell holds about cell_items items per side, however large
the group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pairs_within_groups(rows: DataFrame, group: str, item: str, cell_items: int = 256) -> DataFrame:
    """(group, item_a, item_b) with item_a < item_b for each unordered pair of
    distinct items of a group; ``rows`` holds distinct (group, item) rows."""
    sizes = rows.groupBy(group).agg(F.count(F.lit(1)).alias("_k"))
    b = F.greatest(F.lit(1), F.ceil(F.col("_k") / F.lit(cell_items))).cast("int")
    placed = rows.join(sizes, group).select(
        group, item, b.alias("_b"), F.pmod(F.xxhash64(item), b).cast("int").alias("_bucket")
    )
    others = F.sequence(F.lit(0), F.col("_b") - 1)
    # Left copies go to cells (own bucket, q >= own); right copies to cells (p <= own, own).
    left = placed.select(
        group, F.col(item).alias("_a"), F.col("_bucket").alias("_p"),
        F.explode(F.filter(others, lambda q: q >= F.col("_bucket"))).alias("_q"),
    )
    right = placed.select(
        group, F.col(item).alias("_c"), F.col("_bucket").alias("_q"),
        F.explode(F.filter(others, lambda p: p <= F.col("_bucket"))).alias("_p"),
    )
    joined = left.join(right, [group, "_p", "_q"])
    keep = F.when(F.col("_p") == F.col("_q"), F.col("_a") < F.col("_c")).otherwise(F.lit(True))
    return joined.where(keep).select(
        group, F.least("_a", "_c").alias("item_a"), F.greatest("_a", "_c").alias("item_b")
    )
