"""Quality rules for documents and for the hosts that publish them.

Each document is measured and held against fixed rules.  The share of failing
documents of a host says something about its other documents too, but a small
host's share is mostly chance.  All hosts together give a beta prior (by the mean
and variance of their shares), each host's share is drawn towards it, and a host
whose shrunken share is too high fails as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunestar.functions.expressions import let

SPACE = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"


def without(text: Column, characters: str) -> Column:
    for c in characters:
        text = F.replace(text, F.lit(c), F.lit(""))
    return text


def words_of(text: Column) -> Column:
    """Runs of characters other than white space, in order."""
    inner = F.btrim(text, F.lit(SPACE))
    return F.when(inner == "", F.array().cast("array<string>")).otherwise(F.split(inner, r"[\x20\x09-\x0D]+"))


def repeated_words(words: Column, width: int = 5) -> Column:
    """Number of words inside windows of ``width`` words that the text holds twice or more."""

    def windows(h: Column) -> Column:
        return F.when(F.size(h) < width, F.array().cast("array<bigint>")).otherwise(
            F.transform(F.sequence(F.lit(0), F.size(h) - width), lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(width)]))
        )

    def covered(w: Column) -> Column:
        # Equal windows stand side by side after sorting; their positions, in order, give the words they cover.
        ordered = F.array_sort(F.transform(w, lambda x, i: F.struct(x.alias("w"), i.alias("i"))))
        twice = let(
            ordered,
            lambda o: F.transform(
                F.filter(o, lambda x, i: (x["w"] == F.get(o, i - 1)["w"]) | (x["w"] == F.get(o, i + 1)["w"])), lambda x: x["i"]
            ),
        )
        start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(-width).alias("last"))
        return F.aggregate(
            F.sort_array(twice), start, lambda s, i: F.struct((s["n"] + F.least(F.lit(width), i - s["last"])).alias("n"), i.alias("last")), lambda s: s["n"]
        )

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    return let(let(hashes, windows), lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0).cast("long")).otherwise(covered(w)))


def measured(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with the measures of each whole text and the verdict of the fixed rules.

    Adds ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``,
    ``base_failed`` (under 10 words, or over a fifth of them repeated) and ``failed``
    (also: a symbol on every tenth word, or three lines in ten repeated).
    A null text counts as empty.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(SPACE)) != "")
    bare = without(text, SPACE)
    counts = let(
        words_of(text), lambda w: F.struct(F.size(w).cast("long").alias("n_words"), repeated_words(w).alias("n_repeat_words"))
    )
    line_counts = let(lines, lambda x: F.struct(F.size(x).cast("long").alias("n"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("dup")))
    letters = let(bare, lambda b: F.struct(F.length(b).cast("long").alias("n"), F.length(without(b, SYMBOLS)).cast("long").alias("plain")))
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in MEASURES]
    inner = docs.select(*kept, F.struct(counts.alias("w"), line_counts.alias("l"), letters.alias("c")).alias("_measures"))
    m = F.col("_measures")
    measures = {
        "n_words": m["w"]["n_words"],
        "word_chars": m["c"]["n"],
        "n_symbols": m["c"]["n"] - m["c"]["plain"],
        "n_dup_lines": m["l"]["dup"],
        "n_repeat_words": m["w"]["n_repeat_words"],
    }
    base = (measures["n_words"] < 10) | (100 * measures["n_repeat_words"] > 20 * measures["n_words"])
    other = (10 * measures["n_symbols"] > measures["n_words"]) | (10 * measures["n_dup_lines"] > 3 * m["l"]["n"])
    return inner.select(*kept, *[v.alias(k) for k, v in measures.items()], base.alias("base_failed"), (base | other).alias("failed"))


MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "failed")


def host_verdicts(documents: DataFrame, host_col: str = "source", max_share: float = 0.5) -> DataFrame:
    """Per host: documents, failing ones, share of failures drawn towards all hosts' prior, and whether the host fails.

    ``documents`` has ``host_col`` and boolean ``failed``.  The prior's mean is the
    mean of the hosts' shares; its weight in documents follows from their variance,
    between 1 and 10,000 (equal hosts would make it unbounded).
    """
    hosts = documents.groupBy(F.col(host_col).alias("host")).agg(F.count("*").alias("n_docs"), F.sum(F.col("failed").cast("long")).alias("n_failed"))
    share = F.col("n_failed") / F.col("n_docs")
    prior = hosts.agg(F.avg(share).alias("mean"), F.coalesce(F.var_pop(share), F.lit(0.0)).alias("spread"))
    weight = F.greatest(F.lit(1.0), F.least(F.lit(1e4), F.coalesce(F.try_divide(F.col("mean") * (1 - F.col("mean")), F.col("spread")) - 1, F.lit(1e4))))
    prior = prior.select("mean", weight.alias("weight"))
    # One row of prior for all hosts.
    both = hosts.join(F.broadcast(prior), F.lit(True))
    shrunken = (F.col("n_failed") + F.col("mean") * F.col("weight")) / (F.col("n_docs") + F.col("weight"))
    return both.select("host", "n_docs", "n_failed", shrunken.alias("failure_share"), (shrunken > max_share).alias("host_failed"))


def _judged(docs: DataFrame, text_col: str, host_col: str, max_share: float) -> DataFrame:
    """``docs`` with columns named by their place, measures, ``failure_share`` and ``kept``."""
    # Names of their own keep the columns apart from all results.
    text, host = (f"_{docs.columns.index(c)}" for c in (text_col, host_col))
    rows = measured(docs.toDF(*[f"_{i}" for i in range(len(docs.columns))]), text)
    hosts = host_verdicts(rows, host, max_share).select("host", "failure_share", "host_failed")
    joined = rows.join(hosts, rows[host].eqNullSafe(hosts["host"]), "left")
    return joined.withColumn("kept", ~(F.col("failed") | F.col("host_failed")))


def quality_verdicts(docs: DataFrame, text_col: str = "text", host_col: str = "source", max_share: float = 0.5) -> DataFrame:
    """``docs`` with its measures, its host's ``failure_share`` and ``kept``.

    A document is kept if it passes every rule and its host does not fail.
    Documents without a host share the verdict of one host of their own kind.
    Columns of ``docs`` that bear the name of a result are replaced; repeated rows
    are judged each; long texts are measured whole; an empty table gives an empty result.
    """
    results = [*MEASURES[:-1], "failure_share", "kept"]
    own = [F.col(f"_{i}").alias(c) for i, c in enumerate(docs.columns) if c not in results]
    return _judged(docs, text_col, host_col, max_share).select(*own, *results)


def good_documents(docs: DataFrame, text_col: str = "text", host_col: str = "source", max_share: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that :func:`quality_verdicts` keeps, all columns as they are."""
    return _judged(docs, text_col, host_col, max_share).where("kept").select(*[F.col(f"_{i}").alias(c) for i, c in enumerate(docs.columns)])
