"""Ranked search against scoring every document for every query."""

import math
import re
from collections import Counter

import pytest

from tests.llm.data import documents, words
from tunestar.llm import ranked_search

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def terms(text):
    return re.findall(TERM, re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def expected(docs, queries, k):
    held = [(i, Counter(terms(t))) for i, t in docs]
    held = [(i, c) for i, c in held if c]
    total = sum(c.total() for _, c in held)
    df = Counter(t for _, c in held for t in c)
    out = []
    for item, text in queries:
        scored = []
        for i, c in held:
            m = 10 + 90 * c.total() * len(held) // total
            score = 0
            for t in set(terms(text)) & set(c):
                weight = math.floor(1000 * math.log((2 * len(held) + 2) / (2 * df[t] + 1)))
                score += weight * (10**9 * c[t] // (1000 * c[t] + 8 * m))
            if score > 0:
                scored.append((-score, i is not None, i or 0))
        out += [(item, r, i if known else None, -s) for r, (s, known, i) in enumerate(sorted(scored)[:k], 1)]
    return Counter(out)


QUERIES = [
    (1, " ".join(words(30, 1))), (2, "W5 w17, w5; w200"), (3, "one"), (4, "nothing-like this"), (5, ""), (6, None), (7, "é漢 TWO"),
    (8, " ".join(words(300, 77))), (2, "w5 w17 w200"), (None, "three w9"),
]


@pytest.mark.parametrize("k", [1, 10])
def test_equals_scoring_all(spark, k):
    rows = [(i, t, 3, "x") for i, t, _ in documents()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score int, rank string").repartition(3)
    queries = spark.createDataFrame(QUERIES, "item_id long, text string")
    found = ranked_search.best_documents(docs, queries, k)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert Counter(map(tuple, found.collect())) == expected([r[:2] for r in rows], QUERIES, k)


def test_several_passes_and_few_places(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "QUERIES_PER_PASS", 3)
    monkeypatch.setattr(ranked_search, "_LOOKUPS", 100)
    rows = [(i, t) for i, t, _ in documents()]
    docs, queries = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(QUERIES, "item_id long, text string")
    assert Counter(map(tuple, ranked_search.best_documents(docs, queries, 4).collect())) == expected(rows, QUERIES, 4)


def test_bounds_never_fall_below_scores():
    texts = [" ".join(words(n, n, 300)) for n in range(20, 60)]
    queries = ranked_search.Queries.of([0], [" ".join(words(25, 3, 300))])
    search = ranked_search.Search(queries, queries.vocabulary % 97 + 1, 40, 1600, 40)
    search.weights = search.weights.astype("int64")
    search.places %= 2  # nearly all terms share a place
    search.add(list(range(40)), texts)
    one_by_one = []
    for i, text in enumerate(texts):
        p = queries.postings([text])
        one_by_one += [(-int(search.impacts(p).sum()), True, i)] if len(p.owner) else []
    assert search.best[0] == sorted(one_by_one)


def test_empty_tables(spark):
    docs, queries = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert ranked_search.best_documents(docs.where("false"), queries).count() == 0
    assert ranked_search.best_documents(docs, queries.where("false")).count() == 0
    assert ranked_search.best_documents(docs.selectExpr("doc_id", "cast(null as string) text"), queries).count() == 0
