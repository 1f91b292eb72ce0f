"""Repeated lines across documents, by an exact set-similarity join.

A line's set holds the hashes of its five-word shingles.  All lines order their
tokens the same way, the rarest first, so two lines of Jaccard similarity t share a
token among the first ``n - ceil(t * n) + 1`` of each.  Only those prefixes are
joined.  The sizes and the places of the shared token leave out pairs that can't
reach t, and the full sets decide about the rest.  Of similar lines the later ones
(by document id, then line number) are removed.

A line of one to four words has its whole word sequence as its one token.  Only an
equal line holds that too, so such lines are matched as a whole and need no join.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunestar.llm.quality_rules import SPACE, let, without
from tunestar.llm.tables import stored

#: Token counts are kept for this many groups of hashes, a bound on what the driver reads.
COUNTERS = 2**16


def _tokens(line: Column, width: int) -> Column:
    """Distinct shingle hashes of a line with one blank between its words; null if it has fewer than ``width``."""
    return let(
        F.split(line, " "),
        lambda words: F.when(
            F.size(words) >= width,
            F.array_distinct(F.transform(F.sequence(F.lit(0), F.size(words) - width), lambda i: F.hash(*[F.get(words, i + k) for k in range(width)]))),
        ),
    )


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, percent: int = 75) -> DataFrame:
    """Lines to remove: those whose shingles are ``percent`` or more alike to those of an earlier line.

    Returns ``doc_id`` and ``line_no`` (from 0, lines end at a line feed).  Lines of
    fewer than ``width`` words are alike if they are equal.  Lines without words are
    never removed.  Null and empty texts have no such lines.  Rows without an id are left out.  Of repeated rows with one id all but
    one line of equal number are taken for the same line.
    """
    split = F.posexplode(F.split(text_col, "\n")).alias("line_no", "line")
    lines = docs.select(F.col(id_col).cast("long").alias("doc_id"), split).where("doc_id is not null")
    # Few lines hold white space other than single blanks, and finding that out is cheaper than replacing it.
    other_space = reduce(or_, [F.col("line").contains(c) for c in ("  ", *SPACE[1:])])
    line = F.when(other_space, F.regexp_replace("line", r"[\x20\x09-\x0D]+", " ")).otherwise(F.col("line"))
    lines = lines.withColumn("line", F.btrim(line)).where("line <> ''")
    key = [F.xxhash64("line").alias("k1"), F.xxhash64(F.lit(1), F.col("line")).alias("k2")]
    all_lines = stored(lines.select("doc_id", "line_no", *key, _tokens(F.col("line"), width).alias("tokens")), "line-tokens")
    sets = all_lines.where("tokens is not null")

    # Equal lines: the first one stays and speaks for them in the join.
    place = F.struct("doc_id", "line_no")
    repeats = all_lines.groupBy("k1", "k2").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1")
    later = stored(all_lines.join(repeats, ["k1", "k2"]).where(place != F.col("first")).select("doc_id", "line_no").distinct(), "equal-lines")

    slot = F.col("token").bitwiseAND(COUNTERS - 1)
    counts = {r[0]: r[1] for r in sets.select(F.explode("tokens").alias("token")).groupBy(slot.alias("slot")).count().collect()}
    usual = max(1, sum(counts.values()) // COUNTERS)
    # How often tokens of each group occur, in doublings beyond the usual count.
    levels = ",".join(str((counts.get(i, 0) // usual).bit_length()) for i in range(COUNTERS))
    level = F.split(F.lit(levels), ",").cast("array<bigint>")
    ordered = F.sort_array(F.transform("tokens", lambda t: F.coalesce(F.get(level, t.bitwiseAND(COUNTERS - 1)) * F.lit(2**32) + t, F.lit(0).cast("long"))))
    size = F.size("tokens")
    prefix = F.slice(ordered, F.lit(1), size - F.ceil(size * percent / 100).cast("int") + 1)
    prefixes = sets.select("doc_id", "line_no", size.alias("size"), prefix.alias("prefix")).join(later, ["doc_id", "line_no"], "left_anti")
    heads = stored(prefixes, "line-prefixes").select("doc_id", "line_no", "size", F.posexplode("prefix").alias("at", "token"))
    # Most tokens lead one line only and bring no lines together.
    shared = heads.groupBy("token").count().where("count > 1").select("token")
    heads = stored(heads.join(shared, "token"), "line-heads")

    def met(a: DataFrame, b: DataFrame) -> DataFrame:
        """Pairs of an earlier line of ``a`` and a later one of ``b`` that can be alike, with the number of tokens they met by."""
        a, b = a.alias("a"), b.alias("b")
        earlier = (F.col("a.doc_id") < F.col("b.doc_id")) | (F.col("a.doc_id") == F.col("b.doc_id")) & (F.col("a.line_no") < F.col("b.line_no"))
        # All that two lines share comes at or after the first token they share, so enough must be left there in both.
        # This also leaves out lines of too different sizes.
        left = F.least(F.col("a.size") - F.col("a.at"), F.col("b.size") - F.col("b.at"))
        alike = (100 + percent) * left >= percent * (F.col("a.size") + F.col("b.size"))
        pairs = a.join(b, (F.col("a.token") == F.col("b.token")) & earlier & alike)
        return pairs.groupBy(F.struct("a.doc_id", "a.line_no").alias("x"), F.struct("b.doc_id", "b.line_no").alias("y")).agg(F.count("*").alias("shared"))

    held = sets.select("doc_id", "line_no", "tokens").join(heads.select("doc_id", "line_no").distinct(), ["doc_id", "line_no"])
    held = stored(held.select(place.alias("place"), "tokens"), "paired-lines")

    def similar(pairs: DataFrame) -> DataFrame:
        """Later lines of the pairs whose full sets are alike."""
        both = pairs.join(held.select(F.col("place").alias("x"), F.col("tokens").alias("tx")), "x").join(held.select(F.col("place").alias("y"), F.col("tokens").alias("ty")), "y")
        common = F.size(F.array_intersect("tx", "ty"))
        return both.where((100 + percent) * common >= percent * (F.size("tx") + F.size("ty"))).select("y.*").distinct()

    # One match is enough to remove a line.  The first line of each token stands in for all that follow it,
    # so a large group of alike lines needs few pairs; only lines it leaves open meet all others.
    firsts = heads.groupBy("token").agg(F.min(F.struct("doc_id", "line_no", "size", "at")).alias("first")).select("token", "first.*")
    likeliest = met(firsts, heads).groupBy("y").agg(F.max_by("x", "shared").alias("x"))
    sure = stored(similar(likeliest), "similar-lines")
    others = stored(met(heads, heads.join(sure, ["doc_id", "line_no"], "left_anti")), "line-pairs")
    return later.unionByName(sure).unionByName(similar(others)).distinct()


def removed_by_document(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Documents that lose lines: ``doc_id``, ``removed_lines`` (sorted numbers)."""
    return repeated_lines(docs, id_col, text_col).groupBy("doc_id").agg(F.sort_array(F.collect_set("line_no")).alias("removed_lines"))


def without_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with repeated lines taken out of the text; all columns and rows stay."""
    removed = removed_by_document(docs, id_col, text_col)
    joined = docs.join(removed, docs[id_col].cast("long") == removed["doc_id"], "left")
    gone, whole = removed["removed_lines"], docs[text_col]
    left = F.array_join(F.filter(F.split(whole, "\n"), lambda line, i: ~F.array_contains(gone, i)), "\n")
    text = F.when(gone.isNull(), whole).otherwise(left)
    return joined.select(*[(text if c == text_col else docs[f"`{c}`"]).alias(c) for c in docs.columns])


def without_copied_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_left: int = 25) -> DataFrame:
    """``docs`` without repeated lines, and without the documents that consist of them.

    Of a later copy, or near copy, of a document only the edited lines would stay.  So a document goes if less
    than ``least_left`` percent of its characters other than white space is left; one without any goes too.
    """
    size = "_size"
    while size in docs.columns:
        size = f"_{size}"
    sized = docs.withColumn(size, F.length(without(F.coalesce(text_col, F.lit("")), SPACE)))
    left = F.length(without(F.coalesce(text_col, F.lit("")), SPACE))
    kept = without_repeated_lines(sized, id_col, text_col).where((left > 0) & (100 * left >= least_left * F.col(size)))
    return kept.drop(size)
