"""Benchmark passages in documents, by edit distance over words.

A random walk copies words of a text into a longer string: at each step it
writes the current word and moves on or stays, as a random bit of that word and
step says.  Walks over texts that are a few edits apart fall back into step, so a
small edit distance becomes a small number of differing places.  Sampling a few
places then gives equal keys for similar texts.  Windows of a document as long as
a benchmark item meet the items of equal keys in any of ``WALKS`` walks.  The exact
edit distance of the item to the closest stretch of words, of any length, in and
around the window decides.  Walks may miss a pair at the largest distance, so windows
also meet the items that have one of their rarest word pairs in them, as many as the
edits can break and one more.

Windows that hold too few word pairs of any benchmark item to be within the
allowed distance are left out first; no match is lost by that, because each edit
changes two pairs at most.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tunestar.llm.wordhash import mix, shingle_hashes, slices, word_hashes

WALKS = 24
PLACES = 3
#: Benchmark items held in memory at once; more take further passes over the documents.
ITEMS_PER_PASS = 50_000
_FILTER_BITS = 20
_RANDOM = np.random.default_rng(41)
_PLACES = _RANDOM.random((PLACES, WALKS))


def _keys(windows: list[np.ndarray]) -> np.ndarray:
    """For each walk (row) and window (column), a key of the words that the walk writes at the sampled places."""
    lengths = np.array([len(w) for w in windows])
    longest = int(lengths.max())
    # Past the end of a window the walk writes a word of its own.
    words = np.ones((len(windows), longest + 1), np.uint64)
    for row, window in zip(words, windows):
        row[: len(window)] = window
    seeds = np.random.default_rng(43).integers(1, 2**63, (2 * longest, WALKS), dtype=np.uint64)
    column = np.arange(len(windows))
    steps = 2 * longest
    at = np.zeros((WALKS, len(windows)), np.int64)
    written = np.empty((steps, WALKS, len(windows)), np.uint64)
    for step in range(steps):
        word = words[column, np.minimum(at, longest)]
        written[step] = word
        at += ((word ^ seeds[step][:, None]) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(63)).astype(np.int64)
    key = np.tile(lengths.astype(np.uint64), (WALKS, 1))
    for places in _PLACES:
        # A walk takes two steps for each word on average; most have not ended before 1.7.
        chosen = (places[:, None] * 1.7 * lengths).astype(np.int64)
        key = mix(key * np.uint64(31) + written[chosen, np.arange(WALKS)[:, None], column])
    return key


def _distances(a: list, b: list, anywhere: bool) -> list[int]:
    """Words to insert, delete or replace between ``a`` and a stretch of ``b``, for each end of the stretch.

    The stretch starts ``anywhere`` or with ``b``.  One column of the table at a time, as bits of an integer.
    """
    held: dict = defaultdict(int)
    for i, x in enumerate(a):
        held[x] |= 1 << i
    full, top = (1 << len(a)) - 1, 1 << (len(a) - 1)
    plus, minus, distances = full, 0, [len(a)]
    for x in b:
        same = held.get(x, 0)
        level = (((same & plus) + plus) ^ plus) | same | minus
        up, down = minus | ~(level | plus) & full, plus & level
        distances.append(distances[-1] + bool(up & top) - bool(down & top))
        up = up << 1 | (not anywhere)
        plus, minus = (down << 1 | ~(level | up)) & full, up & level & full
    return distances


def closest_stretch(item: list, words: list, most: int) -> tuple[int, int, int] | None:
    """Distance, first word and length of the stretch of ``words`` closest to ``item``; None if over ``most`` edits away.

    Of equally close ones the nearest to the item's length counts, then the first.
    """
    ends = _distances(item, words, True)
    least = min(ends)
    if least > most:
        return None
    places = []
    for end in (k for k, distance in enumerate(ends) if distance == least):
        back = _distances(item[::-1], words[max(0, end - len(item) - least) : end][::-1], False)
        places += [(abs(n - len(item)), end - n, n) for n, distance in enumerate(back) if distance == least]
    return least, *min(places)[1:]


class Items:
    """Benchmark items ready for search."""

    def __init__(self, ids: list[int], texts: list[str], share: float, min_words: int) -> None:
        words, starts = word_hashes(texts)
        self.share = share
        self.ids: list[int] = []
        self.words: list[np.ndarray] = []
        # For each pair of words (by its leading bits) the lengths of the items that hold it, as bits.
        self.pairs = np.zeros(1 << _FILTER_BITS, np.uint64)
        for item_id, a, b in zip(ids, starts[:-1], starts[1:]):
            if b - a >= min_words:
                self.ids.append(item_id)
                self.words.append(words[a:b])
                self.pairs[self._slots(words[a:b])] |= np.uint64(1 << (b - a) % 64)
        self.lengths = sorted({len(w) for w in self.words})
        self.lookup: list[dict[int, list[int]]] = [defaultdict(list) for _ in range(WALKS)]
        for first in range(0, len(self.words), 500):
            for table, keys in zip(self.lookup, _keys(self.words[first : first + 500]).tolist()):
                for i, key in enumerate(keys, first):
                    table[key].append(i)
        # For each length and word pair the items that have it among their rarest.
        self.rare: dict[int, dict[int, list[int]]] = defaultdict(lambda: defaultdict(list))
        pairs = [shingle_hashes(w, 2) for w in self.words]
        values, counts = np.unique(np.concatenate([*pairs, np.zeros(0, np.uint64)]), return_counts=True)
        for i, own in enumerate(pairs):
            order = np.lexsort((own, counts[np.searchsorted(values, own)]))
            for pair in set(own[order[: 2 * int(share * len(self.words[i])) + 1]].tolist()):
                self.rare[len(self.words[i])][pair].append(i)
        self.rare = {n: dict(table) for n, table in self.rare.items()}

    @staticmethod
    def _slots(words: np.ndarray) -> np.ndarray:
        return shingle_hashes(words, 2) >> np.uint64(64 - _FILTER_BITS)

    def _windows(self, texts: list[str]) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """Windows with enough pairs of items of their length: text, first word around, words around and words.

        The words around are as many on each side as an item can have edits.  A window may
        pass the end of its text by as many, for items that lost words there.
        """
        words, bounds = word_hashes(texts)
        if len(words) < 2 or not self.lengths:
            return
        padded = np.concatenate([words, np.ones(self.lengths[-1] + 1, np.uint64)])
        held = self.pairs[self._slots(padded)]
        hits = np.flatnonzero(held)
        for n in self.lengths:
            seen = set()
            edits = int(self.share * n)
            least = n - 1 - 2 * edits
            # Runs of ``least`` hits that fit into a window, and the first words of the windows around each.
            spans = hits[least - 1 :] - hits[: max(0, len(hits) - least + 1)]
            close = np.flatnonzero(spans <= n - 2)
            room = n - 1 - spans[close]
            before = np.arange(room.sum()) - np.repeat(np.cumsum(room) - room, room)
            windows = np.unique(np.repeat(hits[close], room) - before)
            windows = windows[(windows >= 0) & (windows + n - edits <= len(words))]
            for some in np.array_split(windows, len(windows) // 10_000 + 1):
                own = held[some[:, None] + np.arange(n - 1)] >> np.uint64(n % 64) & np.uint64(1)
                some = some[own.sum(1) >= least]
                owner = np.searchsorted(bounds, some, "right") - 1
                within = some + n - edits <= bounds[owner + 1]
                for start, text in zip(some[within].tolist(), owner[within].tolist()):
                    first, end = int(bounds[text]), int(bounds[text + 1])
                    window = words[start : min(start + n, end)]
                    if len(window) < n:
                        window = np.concatenate([window, np.ones(n - len(window), np.uint64)])
                    low = max(first, start - edits)
                    around = words[low : min(start + n + edits, end)]
                    # Of windows in a text that are equal with all around them the first one tells all.
                    key = text, window.tobytes(), around.tobytes()
                    if key not in seen:
                        seen.add(key)
                        yield text, low - first, around, window

    def search(self, texts: list[str]) -> dict[tuple[int, int], tuple[int, int, int]]:
        """Best match (distance, first word, words) for each pair of a text's position and an item's position."""
        best: dict[tuple[int, int], tuple[int, int, int]] = {}
        windows = (w for first, last in slices(texts) for w in ((first + t, *rest) for t, *rest in self._windows(texts[first:last])))
        while some := list(islice(windows, 500)):
            tried: Counter = Counter()
            for table, keys in zip(self.lookup, _keys([w[-1] for w in some]).tolist()):
                for k, key in enumerate(keys):
                    if key in table:
                        tried.update((k, i) for i in table[key])
            for k, (*_, window) in enumerate(some):
                table = self.rare[len(window)]
                near = {i for pair in shingle_hashes(window, 2).tolist() if pair in table for i in table[pair]}
                tried.update((k, i) for i in near)
            # Pairs that met in most walks come first: after an exact match nothing is left to find.
            for k, i in sorted(tried, key=lambda pair: (-tried[pair], pair)):
                text, low, around, _ = some[k]
                known = best.get((text, i))
                if known and known[0] == 0:
                    continue
                n = len(self.words[i])
                match = closest_stretch(self.words[i].tolist(), around.tolist(), known[0] if known else int(self.share * n))
                if match:
                    found = (match[0], low + match[1], match[2])
                    best[text, i] = min(found, known or found, key=lambda m: (m[0], abs(m[2] - n), m[1]))
        return best


def _passes(benchmark: DataFrame, item_id: str, item_text: str, share: float, min_words: int) -> Iterator[Items]:
    ids: list[int] = []
    texts: list[str] = []
    for row in benchmark.select(F.col(item_id).cast("long"), F.col(item_text)).where(F.col(item_text).isNotNull()).toLocalIterator():
        ids.append(row[0])
        texts.append(row[1])
        if len(ids) == ITEMS_PER_PASS:
            yield Items(ids, texts, share, min_words)
            ids, texts = [], []
    yield Items(ids, texts, share, min_words)


_MATCHES = pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("distance", pa.int64()), ("first_word", pa.int64()), ("n_words", pa.int64())])


def benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_id: str = "item_id", item_text: str = "text", share: float = 0.2, min_words: int = 8
) -> DataFrame:
    """Benchmark items that occur in documents with at most ``share`` of their words edited.

    Returns ``doc_id``, ``item_id``, ``distance`` (edited words), ``first_word`` (from
    0) and ``n_words`` of the closest place, one row per document row and item.
    White space and the case of A-Z don't count.  Null, empty and short texts match
    nothing; items under ``min_words`` words are no evidence and are left out; equal
    items all match.  A null id stays null.
    """
    found = None
    for items in _passes(benchmark, item_id, item_text, share, min_words):
        held = docs.sparkSession.sparkContext.broadcast(items)

        def run(batches: Iterator[pa.RecordBatch], held=held) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids, texts = batch.column(0).to_pylist(), [t or "" for t in batch.column(1).to_pylist()]
                rows = [(ids[text], held.value.ids[i], *match) for (text, i), match in sorted(held.value.search(texts).items())]
                yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], pa.int64()) for k in range(5)], schema=_MATCHES)

        part = docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(run, "doc_id long, item_id long, distance long, first_word long, n_words long")
        found = part if found is None else found.unionByName(part)
    return found


def without_benchmark(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_id: str = "item_id", item_text: str = "text", share: float = 0.2, min_words: int = 8) -> DataFrame:
    """The rows of ``docs``, all columns as they are, whose text holds no benchmark item (see :func:`benchmark_matches`)."""
    at = docs.columns.index(text_col)
    schema = T.StructType(docs.schema.fields)
    for items in _passes(benchmark, item_id, item_text, share, min_words):
        held = docs.sparkSession.sparkContext.broadcast(items)

        def run(batches: Iterator[pa.RecordBatch], held=held) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                texts = [t or "" for t in batch.column(at).to_pylist()]
                keep = np.ones(len(texts), bool)
                keep[[text for text, _ in held.value.search(texts)]] = False
                yield batch.filter(pa.array(keep))

        docs = docs.mapInArrow(run, schema)
    return docs
