"""Collocations against counting every phrase in plain Python."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.data import documents
from tunestar.llm import collocations


def pieces(text):
    lower = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    return [re.findall(r"[^\x20\x09]+", p) for p in re.split(r"[.,;:!?\x0A-\x0D]", lower)]


def expected(rows, k, longest, least):
    out = []
    rows = [("und" if lang is None else lang, text) for _, lang, text in rows]
    for lang in {r[0] for r in rows}:
        f = Counter()
        for own, text in rows:
            if own == lang:
                for p in pieces(text):
                    f.update(tuple(p[i : i + m]) for m in range(1, longest + 1) for i in range(len(p) - m + 1))
        n = sum(c for w, c in f.items() if len(w) == 1)
        frequent = {w: a for w, a in f.items() if len(w) > 1 and a >= least}
        scored = []
        for w, a in frequent.items():
            score, _, l, r = min((10**6 * a * a // (f[w[:c]] * f[w[c:]]), c, f[w[:c]], f[w[c:]]) for c in range(1, len(w)))
            inside = [b for v, b in frequent.items() if len(v) > len(w) and any(v[i : i + len(w)] == w for i in range(len(v)))]
            if not any(100 * b >= 50 * a for b in inside):
                scored.append((-score, -a, " ".join(w).encode(), l, r))
        out += [(lang, rank, p.decode(), -a, l, r, n, -s) for rank, (s, a, p, l, r) in enumerate(sorted(scored)[:k], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    r = random.Random(5)
    vocabulary = ["The", "the", "big", "red", "é", "漢字", "new-york", "a", "of", "\x00x", "İ", "cat"]
    texts = ["".join(r.choice(vocabulary) + r.choice([" "] * 9 + ["\t ", ". ", "\n", ",", "\r\n"]) for _ in range(120)) for _ in range(60)]
    rows = [(i, r.choice(["en", "de", None]), t) for i, t in enumerate(texts)]
    return rows + [(i, "en", t) for i, t, _ in documents()] + [(1, "fr", None), (2, "fr", ""), (3, "", "a b")]


@pytest.mark.parametrize("k, longest, least", [(2000, 3, 10), (7, 4, 3), (50, 2, 5)])
def test_equals_plain_counts(spark, monkeypatch, rows, k, longest, least):
    monkeypatch.setattr(collocations, "SHARD", 3000)
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, lang string, text string, n int").repartition(3)
    found = collocations.collocations(docs, k, longest, least)
    assert sorted(map(tuple, found.collect())) == expected(rows, k, longest, least)


def test_empty_table(spark):
    assert collocations.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_intervals_extend_both_ways():
    words = np.random.default_rng(1).integers(0, 5, 400).astype(np.int32)
    index = collocations.WordIndex(words, 4)

    def counted(phrases):
        at = index.places[phrases.first]
        return {tuple(index.text[p : p + phrases.words].tolist()): n for p, n in zip(at, phrases.counts.tolist())}

    left = right = index.single_words()
    for m in range(1, 5):
        plain = Counter(tuple(words[i : i + m].tolist()) for i in range(len(words) - m + 1))
        assert counted(left) == counted(right) == {w: n for w, n in plain.items() if 0 not in w}
        if m < 4:
            left, right = index.to_the_left(right if m % 2 else left), index.to_the_right(left)
