"""A text quality classifier learned from good examples and unlabelled text.

Bad examples are not needed: the loss over bad text is that over all unlabelled text
less the part that good text has in it, by the class prior.  That difference is kept
from falling below zero, which would reward learning the examples by heart.

The prior itself is estimated from the same two lists.  A first model tells good examples from
unlabelled text.  Where it is surest, nearly all unlabelled texts are good ones, so the share of
unlabelled texts found there, over the share of good examples found there, comes close to the prior.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunestar.llm.wordhash import shingle_hashes, slices, word_hashes

#: Most examples of either kind that are fitted; scores don't depend on the table's size.
SAMPLE = 20_000

_KINDS = np.zeros(256, np.int64)
for _kind, _characters in enumerate((b" \t", b"\n", b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:'\"?-()", b"!", b"|", b"#*$%&<>"), 1):
    _KINDS[list(_characters)] = _kind


def features(texts: list[str]) -> np.ndarray:
    """Shape of each text: length, repetition and the share of each kind of character."""
    out = np.zeros((len(texts), 16))
    for first, last in slices(texts):
        words, starts = word_hashes(texts[first:last])
        for i, (text, a, b) in enumerate(zip(texts[first:last], starts[:-1], starts[1:]), first):
            data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
            n = b - a
            if not n:
                continue
            _, counts = np.unique(words[a:b], return_counts=True)
            pairs = shingle_hashes(words[a:b], 2)
            kinds = np.bincount(_KINDS[data], minlength=10) / len(data)
            expected = min(1.0, 8 / np.sqrt(n))
            out[i] = [np.log1p(n), len(data) / n / 10, len(counts) / n - expected, counts.max() / n, len(np.unique(pairs)) / max(1, len(pairs)), float(n < 10), *np.sqrt(kinds)]
    return out


class Model:
    """One hidden layer over standardised features."""

    def __init__(self, good: np.ndarray, unlabelled: np.ndarray, prior: float | None, hidden: int = 24, rounds: int = 1500) -> None:
        """Without a ``prior``, all unlabelled texts count as bad."""
        self.mean, self.scale = unlabelled.mean(0), unlabelled.std(0) + 1e-3
        random = np.random.default_rng(5)
        self.parts = [random.normal(0, 0.3, (good.shape[1], hidden)), np.zeros(hidden), random.normal(0, 0.3, hidden), np.zeros(1)]
        good, unlabelled = self._standard(good), self._standard(unlabelled)
        first = [np.zeros_like(p) for p in self.parts]
        second = [np.zeros_like(p) for p in self.parts]
        for t in range(1, rounds + 1):
            p, u = good[random.integers(0, len(good), 1024)], unlabelled[random.integers(0, len(unlabelled), 1024)]
            hp, sp = self._forward(p)
            hu, su = self._forward(u)
            # Sigmoid loss: a good text costs 1 - score, a bad one costs score.
            slope_p, slope_u = sp * (1 - sp) / len(p), su * (1 - su) / len(u)
            if prior is None:
                steps = self._slopes(p, hp, -slope_p), self._slopes(u, hu, slope_u)
            elif su.mean() >= prior * sp.mean():
                steps = self._slopes(p, hp, -2 * prior * slope_p), self._slopes(u, hu, slope_u)
            else:
                steps = self._slopes(p, hp, prior * slope_p), self._slopes(u, hu, -slope_u)
            for k, (a, b) in enumerate(zip(*steps)):
                g = a + b + 1e-4 * self.parts[k]
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.999 * second[k] + 0.001 * g * g
                self.parts[k] = self.parts[k] - 0.01 * (first[k] / (1 - 0.9**t)) / (np.sqrt(second[k] / (1 - 0.999**t)) + 1e-8)

    def _standard(self, x: np.ndarray) -> np.ndarray:
        return np.clip((x - self.mean) / self.scale, -8, 8)

    def _forward(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        h = np.tanh(x @ self.parts[0] + self.parts[1])
        return h, 1 / (1 + np.exp(-np.clip(h @ self.parts[2] + self.parts[3], -30, 30)))

    def _slopes(self, x: np.ndarray, h: np.ndarray, out: np.ndarray) -> list[np.ndarray]:
        inner = out[:, None] * self.parts[2] * (1 - h * h)
        return [x.T @ inner, inner.sum(0), h.T @ out, np.array([out.sum()])]

    def score(self, x: np.ndarray) -> np.ndarray:
        return self._forward(self._standard(x))[1]


class Undecided:
    """Stands in for a model where there is nothing to learn from."""

    def score(self, x: np.ndarray) -> np.ndarray:
        return np.full(len(x), 0.5)


def class_prior(good: np.ndarray, unlabelled: np.ndarray) -> float:
    """Share of good texts among the unlabelled ones.

    The threshold is the one with the smallest upper bound for the share, so that it doesn't rest on a few texts.
    The model is fitted to one half of each list and applied to the other.
    """
    first = Model(good[::2], unlabelled[::2], None, rounds=500)
    p, u = np.sort(first.score(good[1::2])), np.sort(first.score(unlabelled[1::2]))
    at = np.unique(p)
    above_p, above_u = 1 - np.searchsorted(p, at) / len(p), 1 - np.searchsorted(u, at) / len(u)
    doubt = np.sqrt(np.log(40) / 2) * (1 / np.sqrt(len(p)) + 1 / np.sqrt(len(u)))
    best = np.argmin((above_u + doubt) / above_p)
    return float(min(1.0, above_u[best] / above_p[best]))


def fit(docs: DataFrame, labels: DataFrame, training: Column, sample: int = SAMPLE) -> Model | Undecided:
    """Learn from the ``doc_id`` and ``text`` of ``docs`` and the rows of ``labels`` with ``quality`` 1 (good).

    Only rows where ``training`` (a condition on ``doc_id``) holds are used, at most
    ``sample`` good examples and as many unlabelled texts, chosen by a hash of the id.  Labels of bad
    texts are not used.  Null texts are empty, long ones are read whole, repeated rows count each time.  With fewer
    than two texts of either kind every score is 0.5.
    """
    known = labels.select("doc_id", "quality").where(training & F.col("quality").isNotNull()).distinct()
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    good = known.where("quality = 1").select("doc_id", F.lit(True).alias("good")).orderBy(*order).limit(sample)
    other = docs.select("doc_id").where(training).distinct().select("doc_id", F.lit(False).alias("good")).orderBy(F.xxhash64(F.lit(1), "doc_id"), "doc_id").limit(sample)
    # Both lists are bounded by the sample size.
    chosen = docs.select("doc_id", "text").join(F.broadcast(good.unionByName(other)), "doc_id").select("good", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = features([t or "" for t in batch.column(1).to_pylist()])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(x.tolist(), pa.list_(pa.float64()))], ["good", "x"])

    rows = chosen.mapInArrow(run, "good boolean, x array<double>").toArrow()
    marks, x = np.array(rows["good"].to_pylist(), bool), np.array(rows["x"].to_pylist()).reshape(-1, 16)
    if min(marks.sum(), (~marks).sum()) < 2:
        return Undecided()
    # Rows arrive in any order; sorting makes the fit repeatable.
    by_value = np.lexsort(x.T)
    marks, x = marks[by_value], x[by_value]
    # In the order of values every second row is like those next to it, so both halves are alike.
    return Model(x[marks], x[~marks], class_prior(x[marks], x[~marks]))


def scores(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: better text) of each row; null texts count as empty."""
    held = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = features([t or "" for t in batch.column(1).to_pylist()])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(held.value.score(x))], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")
