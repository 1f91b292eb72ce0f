"""Custom operators against brute force: chunked windows, split pairs, PageRank, similarity."""

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tunestar.operators.graph import pagerank
from tunestar.operators.pairs import pairs_within_groups
from tunestar.operators.sequences import forward_fill, with_neighbour


@pytest.fixture(scope="module")
def sequence_rows(spark):
    rng = random.Random(5)
    rows = []
    for key in range(6):
        # key 0 is heavy: most rows, spread over many chunks
        for _ in range(400 if key == 0 else 30):
            rows.append((key, rng.randrange(0, 40 * 3_600_000), rng.choice([None, rng.randrange(100)])))
    return spark.createDataFrame(rows, "k long, t long, v long")


@pytest.mark.parametrize("direction", ["previous", "next"])
def test_with_neighbour_equals_plain_window(spark, sequence_rows, direction):
    df = sequence_rows.dropDuplicates(["k", "t"])
    got = with_neighbour(df, ["k"], ["t"], ["t", "v"], "t", direction, chunk_ms=3_600_000)
    w = Window.partitionBy("k").orderBy("t")
    shift = F.lag if direction == "previous" else F.lead
    exp = df.select("*", shift("t").over(w).alias(f"{direction}_t"), shift("v").over(w).alias(f"{direction}_v"))
    assert sorted(got.collect()) == sorted(exp.select(*got.columns).collect())


def test_forward_fill_equals_plain_window(spark, sequence_rows):
    df = sequence_rows.dropDuplicates(["k", "t"])
    got = forward_fill(df, ["k"], ["t"], "v", "t", "filled", chunk_ms=3_600_000)
    w = Window.partitionBy("k").orderBy("t").rowsBetween(Window.unboundedPreceding, 0)
    exp = df.select("*", F.last("v", ignorenulls=True).over(w).alias("filled"))
    assert sorted(got.collect()) == sorted(exp.collect())


def test_forward_fill_treats_ties_as_one_moment(spark):
    df = spark.createDataFrame([(1, 5, None), (1, 5, 8), (1, 5, None), (1, 4, None), (1, 9, None)], "k long, t long, v long")
    got = {(r["t"], r["filled"]) for r in forward_fill(df, ["k"], ["t"], "v", "t", "filled", chunk_ms=6).collect()}
    assert got == {(4, None), (5, 8), (9, 8)}


def test_pagerank_fails_when_it_does_not_settle(spark):
    edges = spark.createDataFrame([("a", "b", 1.0), ("b", "a", 1.0), ("c", "a", 1.0)], "src string, dst string, weight double")
    nodes = spark.createDataFrame([("a",), ("b",), ("c",)], "id string")
    with pytest.raises(RuntimeError):
        pagerank(nodes, edges, max_iter=2)


def test_pairs_within_groups_split_cells(spark):
    rng = random.Random(3)
    rows = {(g, f"s{rng.randrange(60)}") for g in range(8) for _ in range(5 if g else 200)}
    df = spark.createDataFrame(sorted(rows), "g long, s string")
    got = sorted(tuple(r) for r in pairs_within_groups(df, "g", "s", cell_items=7).collect())
    by_group = {}
    for g, s in rows:
        by_group.setdefault(g, set()).add(s)
    exp = sorted((g, a, b) for g, items in by_group.items() for a, b in combinations(sorted(items), 2))
    assert got == exp


def test_pagerank_settles_soon_where_two_nodes_pass_scores_around(spark):
    nodes = spark.createDataFrame([("a",), ("b",), ("c",)], "id string")
    edges = spark.createDataFrame([("a", "b", 1.0), ("b", "a", 1.0), ("c", "a", 1.0)], "src string, dst string, weight double")
    got = {r["id"]: r["score"] for r in pagerank(nodes, edges, max_iter=20).collect()}
    a = 0.135 / 0.2775
    assert got == pytest.approx({"a": a, "b": 0.05 + 0.85 * a, "c": 0.05}, abs=1e-10)


def test_pagerank_matches_power_iteration(spark):
    edges = [("a", "b", 2.0), ("b", "c", 1.0), ("c", "a", 1.0), ("a", "c", 1.0), ("d", "a", 3.0)]
    nodes = spark.createDataFrame([(n,) for n in "abcde"], "id string")
    got = {r["id"]: r["score"] for r in pagerank(nodes, spark.createDataFrame(edges, "src string, dst string, weight double")).collect()}
    names = list("abcde")
    W = np.zeros((5, 5))
    for s, d, w in edges:
        W[names.index(s), names.index(d)] += w
    out = W.sum(1)
    P = np.divide(W, out[:, None], out=np.zeros_like(W), where=out[:, None] > 0)
    r = np.full(5, 0.2)
    for _ in range(500):
        r = 0.15 / 5 + 0.85 * (r @ P + r[out == 0].sum() / 5)
    assert max(abs(got[n] - r[i]) for i, n in enumerate(names)) < 1e-9
    assert abs(sum(got.values()) - 1) < 1e-9
