"""Phrases whose words stand together more often than their parts would by themselves.

Texts are taken in shards of about ``SHARD`` bytes.  A shard's words are indexed by sorting all its
places by the words from there on; next to each place stands the word before it.  The places of a
phrase then form one interval, which splits into those of the phrases one word longer, to the left by
the words before and to the right by the next words.  So all phrases of a shard are counted, one
length after the other, without looking at the text again.  Spark adds up the counts of all shards.

A phrase can only be frequent if every pair of its words is.  Frequent pairs are marked in a bitmap of
fixed size, which the search for longer phrases starts from; a pair marked by chance costs time only.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunestar.llm.tables import stored

SHARD = 1 << 22
_SLOT_BITS = 27
_BREAKS = b".,;:!?\n\x0b\x0c\r"
#: A-Z become a-z, a tab becomes a blank, and all that ends a piece becomes a line feed.
_PLAIN = bytes.maketrans(bytes(range(65, 91)) + b"\t" + _BREAKS, bytes(range(97, 123)) + b" " + b"\n" * len(_BREAKS))
_COUNTS = pa.schema([("lang", pa.string()), ("phrase", pa.string()), ("words", pa.int32()), ("n", pa.int64())])


def numbered_words(texts: list[bytes]) -> tuple[np.ndarray, pa.Array]:
    """Words of all texts as numbers from 1, with a 0 after every piece, and the words themselves."""
    plain = b"\n".join([*texts, b""]).translate(_PLAIN).replace(b"\n", b" \n ")
    coded = pc.list_flatten(pc.split_pattern(pa.array([plain], pa.large_binary()), b" ")).dictionary_encode()
    numbers = np.arange(1, len(coded.dictionary) + 1, dtype=np.int32)
    number = numbers[coded.indices.to_numpy()]
    names = coded.dictionary
    for odd, value in ((b"\n", 0), (b"", -1)):
        at = pc.index(names, pa.scalar(odd, names.type)).as_py()
        if at >= 0:
            number[number == at + 1] = value
    return number[number >= 0], names


@dataclass
class Phrases:
    """Intervals of phrases of ``words`` words: ``first`` places in the index, and ``last`` ones, exclusive."""

    words: int
    first: np.ndarray
    last: np.ndarray

    def __getitem__(self, which: np.ndarray) -> Phrases:
        return Phrases(self.words, self.first[which], self.last[which])

    @property
    def counts(self) -> np.ndarray:
        return self.last - self.first


class WordIndex:
    """Places of a text in order of the ``depth`` words from there on; phrases can be that long."""

    def __init__(self, words: np.ndarray, depth: int) -> None:
        # A last 0 keeps the word before the first place from being one of the text.
        self.text = np.concatenate([words, np.zeros(depth, words.dtype)])
        self.places = np.arange(len(words) + 1, dtype=np.int32)
        for k in reversed(range(depth)):
            self.places = self.places[np.argsort(self.text[np.minimum(self.places + k, len(words))], kind="stable")]
        self.before = self.text[self.places - 1]
        # Sorted by the word before, the places are those one word earlier, in the order of this index.
        self.earlier = np.argsort(self.before, kind="stable").astype(np.int32)

    def _split(self, phrases: Phrases, order: np.ndarray | slice, word: np.ndarray) -> Phrases:
        owner = np.full(len(self.places), -1, np.int32)
        sizes = phrases.counts
        inside = np.arange(sizes.sum()) + np.repeat(phrases.first - (np.cumsum(sizes) - sizes), sizes)
        owner[inside] = np.repeat(np.arange(len(sizes)), sizes)
        owner = owner[order]
        edges = np.flatnonzero((owner[1:] != owner[:-1]) | (word[1:] != word[:-1])) + 1
        first, last = np.concatenate([[0], edges]), np.concatenate([edges, [len(owner)]])
        return Phrases(phrases.words + 1, first, last)[(owner[first] >= 0) & (word[first] > 0)]

    def single_words(self) -> Phrases:
        everything = Phrases(0, np.array([0]), np.array([len(self.places)]))
        return self._split(everything, slice(None), self.text[self.places])

    def to_the_left(self, phrases: Phrases) -> Phrases:
        """The phrases with each word that stands before them somewhere."""
        return self._split(phrases, self.earlier, self.before[self.earlier])

    def to_the_right(self, phrases: Phrases) -> Phrases:
        """The phrases with each word that follows them somewhere."""
        return self._split(phrases, slice(None), self.text[np.minimum(self.places + phrases.words, len(self.text) - 1)])

    def named(self, phrases: Phrases, names: pa.Array) -> pa.Array:
        """The phrases as texts."""
        at = self.places[phrases.first]
        parts = [names.take(pa.array(self.text[at + k] - 1)) for k in range(phrases.words)]
        return pc.binary_join_element_wise(*parts, pa.scalar(b" ", names.type))


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes]]]:
    """Texts by language, as many as a shard holds (a longer text stands alone)."""
    held: dict[str, list[bytes]] = {}
    size = 0
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary())):
            text = text.as_py() or b""
            if size and size + len(text) > SHARD:
                yield from held.items()
                held, size = {}, 0
            held.setdefault(lang, []).append(text)
            size += len(text)
    yield from held.items()


def _counted(texts: DataFrame, count: Callable[[np.ndarray, pa.Array], Iterator[tuple[pa.Array, int, np.ndarray]]]) -> DataFrame:
    """Sums over all shards of what ``count`` finds in one: phrases, their length in words and their counts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, texts in _shards(batches):
            for phrases, words, counts in count(*numbered_words(texts)):
                for at in range(0, len(counts), 100_000):
                    some = phrases.slice(at, 100_000)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * len(some)), some.cast(pa.string()), pa.array(np.full(len(some), words, np.int32)), pa.array(counts[at : at + 100_000])],
                        schema=_COUNTS,
                    )

    return texts.mapInArrow(run, "lang string, phrase string, words int, n long").groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n"))


def _words_and_pairs(words: np.ndarray, names: pa.Array) -> Iterator[tuple[pa.Array, int, np.ndarray]]:
    index = WordIndex(words, 2)
    single = index.single_words()
    yield pa.array([b""], names.type), 0, np.array([single.counts.sum()])
    for phrases in (single, index.to_the_left(single)):
        yield index.named(phrases, names), phrases.words, phrases.counts


def _slots(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Slots of pairs of words, given the checksums of the words; :func:`_bitmap` does the same."""
    return 3 * first + second & (1 << _SLOT_BITS) - 1


def _bitmap(pairs: DataFrame) -> np.ndarray:
    """A bit for each possible slot of a pair, set for the given ones: 16 MB, however many there are."""
    first, second = (F.crc32(F.substring_index("phrase", " ", side).cast("binary")) for side in (1, -1))
    slot = (3 * first + second).bitwiseAND((1 << _SLOT_BITS) - 1)
    rows = pairs.select(slot.alias("slot")).groupBy(F.shiftright("slot", 15).alias("at")).agg(F.expr("bitmap_construct_agg(slot & 32767)").alias("bits"))
    bits = np.zeros(1 << (_SLOT_BITS - 3), np.uint8)
    for row in rows.toLocalIterator():
        bits[row["at"] << 12 : (row["at"] + 1) << 12] = np.frombuffer(row["bits"], np.uint8)
    return bits


def phrase_counts(texts: DataFrame, max_words: int, min_count: int) -> DataFrame:
    """Occurrences of all phrases of up to ``max_words`` words that ``texts`` (lang, text) hold ``min_count`` times.

    Returns ``lang``, ``phrase``, ``words`` and ``n``.  The empty phrase, of no words, counts all words.
    """
    frequent = (F.col("n") >= min_count) | (F.col("words") == 0)
    short = stored(_counted(texts, _words_and_pairs).where(frequent), "phrases")
    if max_words < 3:
        return short.where(F.col("words") <= max_words)
    marked = texts.sparkSession.sparkContext.broadcast(_bitmap(short.where("words = 2")))

    def longer(words: np.ndarray, names: pa.Array) -> Iterator[tuple[pa.Array, int, np.ndarray]]:
        index = WordIndex(words, max_words)
        checksums = np.array([0, *map(zlib.crc32, names.to_pylist())])[index.text]

        def starting_well(phrases: Phrases) -> Phrases:
            at = index.places[phrases.first]
            slots = _slots(checksums[at], checksums[at + 1])
            return phrases[(marked.value[slots >> 3] >> (slots & 7) & 1).astype(bool)]

        phrases = starting_well(index.to_the_right(index.single_words()))
        while phrases.words < max_words:
            phrases = starting_well(index.to_the_left(phrases))
            yield index.named(phrases, names), phrases.words, phrases.counts

    return short.unionByName(stored(_counted(texts, longer).where(frequent), "phrases"))


def collocations(
    docs: DataFrame, k: int = 2000, max_words: int = 3, min_count: int = 10, contained: int = 50, text_col: str = "text", lang_col: str = "lang"
) -> DataFrame:
    """Each language's ``k`` phrases of 2 to ``max_words`` words that hold together best.

    Pieces end at marks and line breaks, phrases stay within pieces, A-Z count as a-z.  A phrase with ``a``
    occurrences, at least ``min_count``, is cut in two where ``1000000 * a * a / (l * r)`` is lowest, rounded
    down, with ``l`` and ``r`` occurrences of the parts; that is its score.  A phrase goes if a longer one that
    holds it has ``contained`` percent of its occurrences or more.

    Returns ``lang``, ``rank`` (from 1), ``phrase``, ``a``, ``l``, ``r``, ``n`` (all words of the language) and
    ``score``, equal scores by ``a``, then by phrase.  A null language is ``und``; null and empty texts
    hold nothing; repeated rows count each time; texts are read whole; an empty table gives no rows; other columns are ignored.
    """
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    counts = phrase_counts(texts, max_words, min_count)
    phrases = counts.where("words > 1").withColumn("parts", F.split("phrase", " "))

    def count_of(part: str, name: str) -> DataFrame:
        return counts.where(f"words between 1 and {max_words - 1}").select("lang", F.col("phrase").alias(part), F.col("n").alias(name))

    # Every cut of every phrase, with the counts of its parts.
    cuts = phrases.select("lang", "phrase", F.col("n").alias("a"), "parts", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut")).select(
        "lang", "phrase", "a", "cut", F.array_join(F.slice("parts", F.lit(1), F.col("cut")), " ").alias("head"),
        F.array_join(F.slice("parts", F.col("cut") + 1, F.size("parts")), " ").alias("tail"),
    )
    cuts = cuts.join(count_of("head", "l"), ["lang", "head"]).join(count_of("tail", "r"), ["lang", "tail"])
    # Products pass 64 bits, so they are made in decimals; counts have up to 15 digits.
    a, l, r = (F.col(c).cast("decimal(15,0)") for c in "alr")
    score = F.call_function("div", a * a * F.lit(1_000_000), l * r)
    lowest = cuts.withColumn("score", score).groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("best"))
    # For every phrase within a longer one, the most occurrences of a longer one.
    starts = F.explode(F.sequence(F.lit(1), F.size("parts") - 1)).alias("start")
    spans = phrases.where("words > 2").select("lang", "n", "parts", starts).select("lang", "n", "parts", "start", F.explode(F.expr("sequence(2, least(size(parts) - 1, size(parts) - start + 1))")).alias("length"))
    longer = spans.groupBy("lang", F.array_join(F.slice("parts", F.col("start"), F.col("length")), " ").alias("phrase")).agg(F.max("n").alias("most"))
    kept = lowest.join(longer, ["lang", "phrase"], "left").where(~F.coalesce(100 * F.col("most") >= contained * F.col("a"), F.lit(False)))
    order = (F.col("best.score").desc(), F.col("a").desc(), "phrase")
    # Groups of phrases narrow a language down before one task ranks it.
    part = Window.partitionBy("lang", F.pmod(F.hash("phrase"), F.lit(64))).orderBy(*order)
    kept = kept.withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= k)
    top = kept.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= k)
    totals = counts.where("words = 0").select("lang", F.col("n").alias("all_words"))
    return top.join(F.broadcast(totals), "lang").select("lang", "rank", "phrase", "a", "best.l", "best.r", F.col("all_words").alias("n"), "best.score")
