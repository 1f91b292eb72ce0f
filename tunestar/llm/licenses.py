"""License notices in texts, by an exact containment join with notice templates.

A template matches where a stretch of text about twice as long holds nine tenths of its distinct
words.  The words of all templates are ordered by how often the corpus uses them.  A stretch that
reaches the threshold must hold one of a template's rarest words, as many as the threshold lets it
miss and one more.  So only the words around these are compared, whatever lines they stand on.

Licenses of one family share most of their notice.  What tells them apart, such as NonCommercial or the
version, is read from the words at the place where the notice names the license.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunestar.llm.quality_rules import let

#: Phrases whose words stand together, and their labels.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

#: Opening words of common license notices and their labels.
TEMPLATES = (
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("apache-2", "Licensed under the Apache License, Version 2.0"),
    ("gpl", "under the GNU General Public License"),
    ("gpl", "under the terms of the GNU General Public License"),
    ("cc-by", "Licensed under CC BY"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution License"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("mpl-2", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("all-rights-reserved", "All rights reserved"),
)
#: Conditions that follow the name of a Creative Commons license, in full and in short.
CONDITIONS = {"noncommercial": "nc", "sharealike": "sa", "noderivatives": "nd", "noderivs": "nd", "nc": "nc", "sa": "sa", "nd": "nd"}
#: Words after "GNU" that make it another license.
GNU_KINDS = {"lesser": "lgpl", "library": "lgpl", "affero": "agpl"}
#: A version of the GNU licenses stands within so many words after their name.
VERSION_WITHIN = 16
#: Words of the templates behind which they name the license.
ANCHORS = ("attribution", "cc", "gnu")
CONTAINED = 0.9

_LETTER = r"[A-Za-z0-9\x{80}-\x{10FFFF}]"
_BREAK = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, _BREAK), "")


def _lower_words(text: Column) -> Column:
    return _words(F.translate(text, _UPPER, _LOWER))


def _all_words(text: str) -> list[str]:
    return re.findall("[a-z0-9]+", text.lower())


def _template_words(text: str) -> list[str]:
    return list(dict.fromkeys(_all_words(text)))


def word_counts(text: DataFrame, words: list[str]) -> dict[str, int]:
    """How often all texts of a one-column table use each of ``words``."""
    used = text.select(F.explode(_words(F.col(text.columns[0]))).alias("word")).where(F.length("word") <= max(map(len, words)))
    rows = used.select(F.lower("word").alias("word")).where(F.col("word").isin(words)).groupBy("word").count().collect()
    return {r[0]: r[1] for r in rows}


def _named(family: str, anchor: str, words: Column, start: Column) -> Column:
    """The license of ``family`` that a notice after ``start`` (from 0) names behind the word ``anchor``; null if it names none."""
    if family not in ("cc-by", "gpl"):
        return F.lit(family)
    table = CONDITIONS if family == "cc-by" else GNU_KINDS
    known = F.create_map(*[F.lit(x) for pair in table.items() for x in pair])

    def named(after: Column) -> Column:
        first, second = (F.try_element_at(known, F.coalesce(F.get(after, F.lit(k)), F.lit(""))) for k in (0, 1))
        if family == "cc-by":
            return F.concat_ws("-", F.lit(family), first, F.when(first.isNotNull(), second))
        version = F.get(F.filter(after, lambda w: w.rlike(r"\Av?[1-3]\z")), F.lit(0))
        return F.concat_ws("-", F.coalesce(first, F.lit(family)), F.ltrim(version, F.lit("v")))

    at = F.array_position(F.slice(words, start + 1, F.size(words)), anchor)
    # "CC BY" has the anchor before its last word.
    skipped = 1 if anchor == "cc" else 0
    return F.when(at > 0, let(F.slice(words, (start + at + skipped).cast("int") + 1, VERSION_WITHIN), named))


def license_labels(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licenses that each whole text names.

    Returns ``id_col``, ``n_words``, ``places`` (word position and label of each phrase),
    ``notices`` (labels of the notices found, sorted) and ``score`` (largest share of a template's
    words found together; 1 with a phrase), one row per input row, repeated rows included.  The case of A-Z
    doesn't count.  Null and empty texts have no words and no labels; long texts are searched whole; an
    empty table gives no rows.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    templates = [(label, _template_words(notice)) for label, notice in TEMPLATES]
    counts = word_counts(docs.select(text.alias("text")), sorted({w for _, ws in templates for w in ws}))
    needed = [math.ceil(CONTAINED * len(ws)) for _, ws in templates]
    ordered = [(label, sorted(ws, key=lambda w: (counts.get(w, 0), w))) for label, ws in templates]
    reach = [len(_all_words(notice)) for _, notice in TEMPLATES]
    prefixes = [ws[: len(ws) - need + 1] for (_, ws), need in zip(ordered, needed)]
    every_prefix = sorted({w for prefix in prefixes for w in prefix})
    rare = rf"(?i)(?<!{_LETTER})(?:{'|'.join(every_prefix)})(?!{_LETTER})"
    phrase = "(?i)" + "|".join(rf"(?<!{_LETTER}){_BREAK.join(p.split())}(?!{_LETTER})" for p in PHRASES)

    def phrase_places(words: Column, phrase: str, label: str) -> Column:
        parts = phrase.split()

        def stands(w: Column, i: Column) -> Column:
            match = w == parts[0]
            for k, part in enumerate(parts[1:], 1):
                match = match & (F.get(words, i + k) == part)
            return F.when(match, F.struct(i.cast("long").alias("word"), F.lit(label).alias("label")))

        return F.array_compact(F.transform(words, stands))

    def places(words: Column) -> Column:
        return F.concat(*[phrase_places(words, p, label) for p, label in PHRASES.items()])

    def notices(words: Column, marks: Column) -> Column:
        """For each template and each of its rare words in the text, the share of its words around and the license named there."""
        found = []
        for (label, own), need, far, prefix in zip(ordered, needed, reach, prefixes):
            tokens = F.array(*map(F.lit, own))
            anchor = next((w for w in ANCHORS if w in own), "")

            def around(mark: Column) -> Column:
                first = F.greatest(mark["at"] - far + 1, F.lit(0))
                common = F.size(F.array_intersect(F.slice(words, first + 1, mark["at"] + far - first), tokens))
                return F.struct((common / len(own)).alias("share"), F.when(common >= need, _named(label, anchor, words, first)).alias("label"))

            found.append(F.transform(F.filter(marks, lambda mark: mark["word"].isin(prefix)), around))
        return F.concat(*found)

    def marked(words: Column) -> Column:
        """The rare words and their places."""
        rare_words = F.array(*map(F.lit, every_prefix))
        return F.array_compact(F.transform(words, lambda w, i: F.when(F.array_contains(rare_words, w), F.struct(i.alias("at"), w.alias("word")))))

    t = F.col("_text")
    no_places = F.array().cast("array<struct<word:long,label:string>>")
    none = F.array().cast("array<struct<share:double,label:string>>")
    rows = docs.select(F.col(id_col), text.alias("_text")).select(
        F.col(id_col),
        F.size(_words(t)).cast("long").alias("n_words"),
        F.when(t.rlike(phrase), let(_lower_words(t), places)).otherwise(no_places).alias("places"),
        F.when(t.rlike(rare), let(_lower_words(t), lambda ws: let(marked(ws), lambda marks: notices(ws, marks)))).otherwise(none).alias("found"),
    )
    share = F.coalesce(F.array_max(F.transform("found", lambda s: s["share"])), F.lit(0.0))
    return rows.select(
        F.col(id_col),
        "n_words",
        "places",
        F.array_sort(F.array_distinct(F.array_compact(F.transform("found", lambda s: s["label"])))).alias("notices"),
        F.when(F.size("places") > 0, F.lit(1.0)).otherwise(share).alias("score"),
    )
