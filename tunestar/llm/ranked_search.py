"""The best documents for many queries at once, by weighted term overlap.

A term that a document holds has an impact there: its weight, which falls with the number of
documents that hold it, times how often it occurs for the document's length.  Every document's
impacts are folded into ``WIDTH`` places, chosen by the term's hash; each place keeps the largest.
Adding up the places of a query's terms gives at least the document's score.  Documents are scored
exactly in the order of these bounds, until a bound falls below the score of the last place that
counts.  So results are exact, though most documents are never scored.

Terms are runs of digits, letters and characters outside ASCII; A-Z count as a-z.  They are compared
by 64-bit hashes.
"""

from __future__ import annotations

from bisect import insort
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunestar.llm.wordhash import slices, word_hashes

WIDTH = 1024
#: Queries held in memory at once; more take further passes over the documents.
QUERIES_PER_PASS = 10_000
#: Places looked up at once, for some documents and all their queries.
_LOOKUPS = 1 << 21
_SEPARATORS = bytes(b for b in range(128) if not chr(b).isalnum())
_BLANKED = bytes.maketrans(_SEPARATORS, b" " * len(_SEPARATORS))


def term_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms in order, and where each text's terms start (one more entry than texts)."""
    return word_hashes([t.encode().translate(_BLANKED).decode() for t in texts])


@dataclass
class Postings:
    """Terms of some documents that queries ask for, in order of document and term."""

    n_terms: np.ndarray
    owner: np.ndarray
    term: np.ndarray
    count: np.ndarray


@dataclass
class Queries:
    """Terms of the queries, as places in the sorted list of all their terms."""

    ids: list
    vocabulary: np.ndarray
    terms: list[np.ndarray]
    _known: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        self._known = np.zeros(1 << 20, bool)
        self._known[self.vocabulary >> np.uint64(44)] = True

    @classmethod
    def of(cls, ids: list, texts: list[str]) -> Queries:
        hashes, starts = term_hashes(texts)
        vocabulary = np.unique(hashes)
        terms = [np.searchsorted(vocabulary, np.unique(hashes[a:b])) for a, b in zip(starts[:-1], starts[1:])]
        asked = [i for i, own in enumerate(terms) if len(own)]
        return cls([ids[i] for i in asked], vocabulary, [terms[i] for i in asked])

    def postings(self, texts: list[str]) -> Postings:
        hashes, starts = term_hashes(texts)
        at = np.flatnonzero(self._known[hashes >> np.uint64(44)])
        place = np.searchsorted(self.vocabulary, hashes[at])
        place[place == len(self.vocabulary)] = 0
        same = self.vocabulary[place] == hashes[at] if len(at) else np.zeros(0, bool)
        owner = np.searchsorted(starts, at[same], "right") - 1
        both, count = np.unique(owner * len(self.vocabulary) + place[same], return_counts=True)
        return Postings(np.diff(starts), both // max(1, len(self.vocabulary)), both % max(1, len(self.vocabulary)), count)


@dataclass
class Search:
    """The best documents so far for every query."""

    queries: Queries
    weights: np.ndarray
    documents: int
    length: int
    k: int

    def __post_init__(self) -> None:
        # A term's hash decides on its place.
        self.places = (self.queries.vocabulary % np.uint64(WIDTH)).astype(np.int64)
        self.best: list[list[tuple]] = [[] for _ in self.queries.terms]
        self.least = np.ones(len(self.queries.terms), np.int64)

    def impacts(self, p: Postings) -> np.ndarray:
        n = p.n_terms[p.owner]
        longer = 10 + 90 * n * self.documents // self.length
        return self.weights[p.term] * (1_000_000_000 * p.count // (1000 * p.count + 8 * longer))

    def add(self, ids: list, texts: list[str]) -> None:
        """Take the documents into the lists where they belong."""
        p = self.queries.postings(texts)
        if not len(p.owner):
            return
        impacts = self.impacts(p)
        sketches = np.zeros((len(texts), WIDTH), np.int64)
        np.maximum.at(sketches, (p.owner, self.places[p.term]), impacts)
        starts = np.searchsorted(p.owner, np.arange(len(texts) + 1))
        held: dict[int, dict[int, int]] = {}

        def score(doc: int, terms: list[int]) -> int:
            if doc not in held:
                own = slice(starts[doc], starts[doc + 1])
                held[doc] = dict(zip(p.term[own].tolist(), impacts[own].tolist()))
            return sum(held[doc].get(t, 0) for t in terms)

        for first, last in self._blocks(len(texts)):
            terms = self.queries.terms[first:last]
            ends = np.cumsum([len(t) for t in terms])
            bounds = np.add.reduceat(sketches[:, self.places[np.concatenate(terms)]], np.concatenate([[0], ends[:-1]]), axis=1)
            hopeful = bounds >= self.least[first:last]
            for q in np.flatnonzero(hopeful.any(0)):
                docs = np.flatnonzero(hopeful[:, q])
                own, best = terms[q].tolist(), self.best[first + q]
                for doc in docs[np.argsort(-bounds[docs, q], kind="stable")].tolist():
                    if bounds[doc, q] < self.least[first + q]:
                        break
                    if (found := score(doc, own)) >= self.least[first + q]:
                        insort(best, (-found, ids[doc] is not None, ids[doc] or 0))
                        del best[self.k :]
                        if len(best) == self.k:
                            self.least[first + q] = -best[-1][0]

    def _blocks(self, texts: int) -> Iterator[tuple[int, int]]:
        """Ranges of queries whose terms, for so many texts, are within the lookups made at once."""
        start = size = 0
        for i, own in enumerate(self.queries.terms):
            if size and size + len(own) * texts > _LOOKUPS:
                yield start, i
                start, size = i, 0
            size += len(own) * texts
        yield start, len(self.queries.terms)


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list[str]]]:
    for batch in batches:
        ids, texts = batch.column(0).to_pylist(), [t or "" for t in batch.column(1).to_pylist()]
        for first, last in slices(texts):
            yield ids[first:last], texts[first:last]


def _statistics(docs: DataFrame, queries: Queries) -> dict[int, int]:
    """Documents that hold each term; at -1 all documents with a term, at -2 all their terms."""
    held = docs.sparkSession.sparkContext.broadcast(queries)
    size = len(queries.vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size + 2, np.int64)
        for _, texts in _texts(batches):
            p = held.value.postings(texts)
            counts[:size] += np.bincount(p.term, minlength=size)
            counts[-1] += np.count_nonzero(p.n_terms)
            counts[-2] += p.n_terms.sum()
        terms = np.concatenate([np.arange(size), [-2, -1]])
        yield pa.RecordBatch.from_arrays([pa.array(terms[counts > 0]), pa.array(counts[counts > 0])], names=["term", "n"])

    rows = docs.mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    return {r.term: r.n for r in rows.collect()}


def _passes(queries: DataFrame, query_id: str, query_text: str) -> Iterator[Queries]:
    ids: list = []
    texts: list[str] = []
    for row in queries.select(F.col(query_id).cast("long"), F.col(query_text)).where(F.col(query_text).isNotNull()).toLocalIterator():
        ids.append(row[0])
        texts.append(row[1])
        if len(ids) == QUERIES_PER_PASS:
            yield Queries.of(ids, texts)
            ids, texts = [], []
    yield Queries.of(ids, texts)


def best_documents(
    docs: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text", query_id: str = "item_id", query_text: str = "text"
) -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for each query, equal scores in order of id.

    Returns ``query_id``, ``rank`` (from 1), the id column and ``score``.  Every row of ``queries`` has a list of
    its own, with fewer rows where fewer documents score, and none where it has no term.  Every row of ``docs``
    counts as a document, so repeated rows can all be listed; a null id comes before others and stays null.
    Null and empty texts hold no term and don't count as documents; long texts are searched whole.  Empty
    tables give no rows.
    """
    texts = docs.select(F.col(id_col).cast("long"), F.col(text_col))
    spark, found = docs.sparkSession, None
    for number, some in enumerate(_passes(queries, query_id, query_text)):
        seen = _statistics(texts, some)
        documents, length = seen.get(-1, 0), seen.get(-2, 0)
        holding = np.array([seen.get(t, 0) for t in range(len(some.vocabulary))])
        weights = np.floor(1000 * np.log((2 * documents + 2) / (2 * holding + 1))).astype(np.int64)
        held = spark.sparkContext.broadcast((some, weights))

        def run(batches: Iterator[pa.RecordBatch], held=held, documents=documents, length=length) -> Iterator[pa.RecordBatch]:
            some, weights = held.value
            search = Search(some, weights, documents, length, k)
            for ids, texts in _texts(batches):
                search.add(ids, texts)
            rows = [(q, some.ids[q], doc if known else None, -score) for q, best in enumerate(search.best) for score, known, doc in best]
            yield pa.RecordBatch.from_arrays([pa.array([r[c] for r in rows], pa.int64()) for c in range(4)], names=["query", "id", "doc", "score"])

        part = texts.mapInArrow(run, "query long, id long, doc long, score long").withColumn("pass", F.lit(number))
        found = part if found is None else found.unionByName(part)
    # Tasks return k rows for a query at most; groups of tasks narrow them down before one task ranks them.
    order = (F.col("score").desc(), F.col("doc").asc_nulls_first())
    some = F.row_number().over(Window.partitionBy("pass", "query", "part").orderBy(*order))
    found = found.withColumn("part", F.spark_partition_id() % 256).withColumn("rank", some).where(F.col("rank") <= k)
    rank = F.row_number().over(Window.partitionBy("pass", "query").orderBy(*order))
    top = found.withColumn("rank", rank).where(F.col("rank") <= k)
    return top.select(F.col("id").alias(query_id), "rank", F.col("doc").alias(id_col), "score")
