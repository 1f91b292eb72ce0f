"""PageRank over a weighted directed graph held as DataFrames.

Each iteration is one join of the edge list with the current ranks and one
aggregation by destination.  The edges stay where their source is looked up, so
only ranks and their flow are shuffled; ranks are checkpointed to the session's reliable
checkpoint folder every few iterations, so lineage stays short and a lost
executor costs at most those iterations.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunestar.session import checkpoint_root

#: Every so many steps of :func:`pagerank` skip ahead.
SKIP_EVERY = 10


def pagerank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tol: float = 1e-11,
    max_iter: int = 300,
) -> DataFrame:
    """Stationary PageRank scores (summing to 1) of ``nodes`` (column id) under
    ``edges`` (src, dst, weight).

    score(v) = (1 - d)/N + d * (sum over u->v of score(u) * w(u,v) / out(u) + dangling / N),
    where dangling is the total score of nodes without out-edges.  Iterates
    until the changes of all scores sum to less than ``tol`` (the scores sum to 1, so
    this holds for any number of nodes); fails if ``max_iter`` steps don't get there.  Each iteration's
    ranks are checkpointed (reliably), which keeps every plan two joins deep;
    the change and the next dangling mass come from one aggregate.

    Groups of nodes that hardly link to others pass their scores around for long: these errors shrink by
    ``damping`` a step, with the same or the opposite sign.  Scores two steps apart tell where they end,
    so some steps skip to there.  Only the steps between decide whether the scores have settled.
    """
    spark = nodes.sparkSession
    checkpoint_root(spark)
    out_w = edges.groupBy("src").agg(F.sum("weight").alias("out"))
    norm = edges.join(out_w, "src").select("src", "dst", (F.col("weight") / F.col("out")).alias("p")).checkpoint()
    norm = norm.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "src").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return _settled(nodes, norm, out_w, damping, tol, max_iter)
    finally:
        norm.unpersist()


def _settled(nodes: DataFrame, norm: DataFrame, out_w: DataFrame, damping: float, tol: float, max_iter: int) -> DataFrame:
    """The scores of :func:`pagerank`; ``norm`` has the share ``p`` of its source's score that each edge passes on."""
    graph = nodes.join(out_w.select(F.col("src").alias("id"), F.lit(False).alias("_sink")), "id", "left").select(
        "id", F.coalesce("_sink", F.lit(True)).alias("sink")
    ).checkpoint()
    n = graph.count()
    if n == 0:
        return graph.select("id", F.lit(0.0).alias("score"))
    ranks = graph.select("id", "sink", F.lit(1.0 / n).alias("score"), F.lit(1.0 / n).alias("old")).checkpoint()
    dangling = ranks.agg(F.sum(F.when(F.col("sink"), F.col("score")))).first()[0] or 0.0
    for step in range(1, max_iter + 1):
        flow = norm.join(ranks.select(F.col("id").alias("src"), "score"), "src").groupBy(F.col("dst").alias("id")).agg(
            F.sum(F.col("score") * F.col("p")).alias("inflow")
        )
        base = (1.0 - damping) / n + damping * dangling / n
        score = F.lit(base) + F.lit(damping) * F.coalesce("inflow", F.lit(0.0))
        skips = step % SKIP_EVERY == 0
        if skips:
            score = (score - F.lit(damping**2) * F.col("old")) / F.lit(1.0 - damping**2)
        ranks = ranks.join(flow, "id", "left").select("id", "sink", score.alias("score"), F.col("score").alias("old")).checkpoint()
        stats = ranks.agg(
            F.sum(F.abs(F.col("score") - F.col("old"))).alias("delta"),
            F.sum(F.when(F.col("sink"), F.col("score"))).alias("dangling"),
        ).first()
        dangling = stats["dangling"] or 0.0
        if not skips and stats["delta"] is not None and stats["delta"] < tol:
            return ranks.select("id", "score")
    raise RuntimeError(f"scores still change by {stats['delta']} after {max_iter} steps")
