"""Personal data in texts: patterns propose, checksums confirm, nearby words adjust.

All places are counted in characters (code points), ends exclusive.  Patterns are
written so that no long run of digits or letters is tried twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunestar.llm.quality_rules import let

_NAME = "[A-Za-z0-9._%+-]"
#: Kind, pattern, a plain text without which nothing can match, words that make it likelier, score without them.
KINDS = (
    ("email", rf"(?:\G|(?<!{_NAME})){_NAME}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@", "mail|contact|write|e-mail", 0.9),
    ("ip", r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", ".", r"\bip\b|address|host|server", 0.6),
    ("card", r"[0-9](?:[\x20-]?[0-9])++", None, "card|visa|credit|payment|karte|tarjeta|carte", 0.7),
    ("phone", r"\+[0-9][\x20().0-9-]+(?<=[0-9])(?<!\+[0-9])", "+", "phone|call|tel|mobile|fax", 0.8),
    ("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?=(?:\x20?[A-Z0-9]){11})", None, "iban|account|bank|konto|cuenta|compte", 0.7),
)
#: Characters on each side of a span in which context words count.
NEARBY = 60


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the digits' sum, every second one from the right doubled, is a multiple of ten."""
    values = F.transform(F.split(F.reverse(digits), ""), lambda d, i: let(d.cast("int") * (1 + i % 2), lambda v: F.when(v > 9, v - 9).otherwise(v)))
    return F.aggregate(values, F.lit(0), lambda a, v: a + v) % 10 == 0


def _mod97(match: Column) -> Column:
    """Whether an account number, its first four characters last and letters as 10 to 35, leaves 1 by 97."""
    plain = F.replace(match, F.lit(" "), F.lit(""))
    moved = F.concat(F.substring(plain, 5, 40), F.substring(plain, 1, 4))

    def step(rest: Column, c: Column) -> Column:
        code = F.ascii(c)
        return F.when(code >= 65, (rest * 100 + code - 55) % 97).otherwise((rest * 10 + code - 48) % 97)

    return F.aggregate(F.split(moved, ""), F.lit(0), step) == 1


def _account(text: Column, at: Column) -> Column:
    """The account number that starts at ``at``, in groups or not; null if no checksum holds.

    What follows can look like more groups, so the number ends with the first group that makes it valid.
    """
    groups = F.split(F.regexp_extract(F.substring(text, at + 1, 2 * 34), r"\A[A-Z0-9]+(?:\x20[A-Z0-9]+)*(?![A-Za-z0-9])", 0), " ")
    ends = F.filter(F.sequence(F.lit(1), F.size(groups)), lambda k: F.length(F.array_join(F.slice(groups, 1, k), "")).between(15, 34))
    return F.get(F.filter(F.transform(ends, lambda k: F.array_join(F.slice(groups, 1, k), " ")), _mod97), F.lit(0))


def _valid(kind: str, match: Column) -> Column:
    n = F.length(_digits(match))
    if kind == "ip":
        # Leading zeros don't count; without them a part has three digits at most.
        return F.forall(F.split(match, r"\."), lambda p: let(F.ltrim(p, F.lit("0")), lambda q: (F.length(q) <= 3) & (F.coalesce(F.substring(q, 1, 3).try_cast("int"), F.lit(0)) <= 255)))
    if kind == "card":
        return F.when(n.between(14, 19), _luhn(_digits(match))).otherwise(F.lit(False))
    if kind == "phone":
        return n.between(10, 15)
    if kind == "iban":
        return match.isNotNull()
    return F.lit(True)


def _spans(text: Column, kind: str, pattern: str, needed: str | None, context: str, score: float) -> Column:
    """Confirmed spans of one kind with their scores."""
    none = F.array().cast("array<struct<start:int,stop:int,kind:string,score:double>>")

    # The texts between matches and the matches in turn give the places.
    def places(matches: Column) -> Column:
        gaps = F.split(text, pattern, -1)
        start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,stop:int,match:string>>").alias("found"))
        pairs = F.zip_with(F.slice(gaps, 1, F.size(matches)), matches, lambda g, m: F.struct(F.length(g).alias("gap"), m.alias("m")))
        def step(s: Column, p: Column) -> Column:
            at = s["at"] + p["gap"]
            match = _account(text, at) if kind == "iban" else p["m"]

            def taken(m: Column) -> Column:
                free = at >= F.coalesce(F.get(s["found"], F.size(s["found"]) - 1)["stop"], F.lit(0))
                new = F.struct(at.alias("start"), (at + F.length(m)).alias("stop"), m.alias("match"))
                return F.when(_valid(kind, m) & free, F.concat(s["found"], F.array(new))).otherwise(s["found"])

            return F.struct((at + F.length(p["m"])).alias("at"), let(match, taken).alias("found"))

        return F.aggregate(pairs, start, step, lambda s: s["found"])

    def scored(s: Column) -> Column:
        first = F.greatest(s["start"] - NEARBY, F.lit(0))
        near = F.lower(F.concat_ws(" ", F.substring(text, first + 1, s["start"] - first), F.substring(text, s["stop"] + 1, F.lit(NEARBY))))
        likely = F.when(near.rlike(context), F.least(F.lit(1.0), F.lit(score + 0.2))).otherwise(F.lit(score))
        return F.struct(s["start"].alias("start"), s["stop"].alias("stop"), F.lit(kind).alias("kind"), likely.alias("score"))

    found = let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda m: F.when(F.size(m) == 0, none).otherwise(F.transform(places(m), scored)))
    return F.when(F.contains(text, F.lit(needed)), found).otherwise(none) if needed else found


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Confirmed spans of personal data in each whole text.

    Returns ``id_col`` and ``spans``, an array of (start, stop, kind, score) by start,
    then kind in the order of ``KINDS``, one row per input row, repeated rows included.  Null and empty
    texts have none; long texts are searched whole; an empty table gives no rows; other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rank = {kind: i for i, (kind, *_) in enumerate(KINDS)}

    def place(s: Column) -> Column:
        order = F.lit(len(rank))
        for kind, i in rank.items():
            order = F.when(s["kind"] == kind, F.lit(i)).otherwise(order)
        return F.struct(s["start"].alias("start"), order.alias("rank"), s.alias("span"))

    every = F.concat(*[_spans(F.col("_text"), *kind) for kind in KINDS])
    held = docs.select(F.col(id_col), text.alias("_text")).select(F.col(id_col), every.alias("spans"))
    return held.select(F.col(id_col), F.transform(F.sort_array(F.transform("spans", place)), lambda p: p["span"]).alias("spans"))
