"""Strict, typed parsing of JSON text into staging columns.

Each text value must hold exactly one JSON object.  Keys match columns by
exact, case-sensitive name; unknown keys are ignored; an absent key or a JSON
null gives NULL.  Type rules per column kind:

* string columns take JSON strings verbatim (escapes decoded); any other value is bad;
* integer columns take a JSON number or numeric string with no fractional
  part (``123.0`` is 123); ``""`` gives NULL; fractions, other text and
  out-of-range values are bad;
* double columns take a number or numeric string; ``""`` gives NULL.

Most records hold only plain values under keys in column order.  One regular
expression finds these, and ``from_json`` reads them in one pass; all others have
each value looked at.

Parsing uses Spark's VARIANT functions, so it runs in the JVM with no Python
per row.  Each text is wrapped in ``[`` and ``]`` before parsing, which turns
two objects written back to back into a parse failure instead of silently
keeping the first.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, IntegerType, LongType, StringType, StructField, StructType

from tunestar.functions.expressions import let

REASON = "_reason"
#: Texts that count as numbers; names such as NaN and suffixes such as 12d don't.
_NUMBER = r"\A\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"
_NUMERIC = ("TINYINT", "SMALLINT", "INT", "BIGINT", "DECIMAL", "DOUBLE", "FLOAT")


def _kind(kind: DataType) -> str:
    if isinstance(kind, StringType):
        return "string"
    if isinstance(kind, IntegerType):
        return "int"
    if isinstance(kind, LongType):
        return "bigint"
    if isinstance(kind, DoubleType):
        return "double"
    raise TypeError(f"unsupported column type {kind}")


_INTEGER = r"-?(?:0|[1-9][0-9]{0,%d})"
#: JSON values that ``from_json`` reads as the rules above ask, for each kind.  Doubles hold 15 digits exactly.
_PLAIN = {
    "string": r'"[^"\\\x00-\x1F]*+(?:\\(?:["\\/bfnrt]|u[0-9A-Ca-cEFef][0-9A-Fa-f]{3})[^"\\\x00-\x1F]*+)*+"',
    "int": rf'{_INTEGER % 8}(?:\.0)?|"(?:{_INTEGER % 8})?"',
    "bigint": rf'{_INTEGER % 14}(?:\.0)?|"(?:{_INTEGER % 14})?"',
    "double": rf"{_INTEGER % 14}(?:\.[0-9]{{1,15}})?",
}


def _plain_record(paths: Sequence[str], kinds: Sequence[str]) -> tuple[str, StructType, list[str]] | None:
    """What tells a plain record: a pattern, its schema for ``from_json``, and the keys around it.

    A key that comes twice or out of order doesn't fit the pattern.  None unless the paths are different keys of one object.
    """
    steps = [re.findall(r"\['(\w+)'\]", path) for path in paths]
    if any(not s or path != "$" + "".join(f"['{key}']" for key in s) for s, path in zip(steps, paths)):
        return None
    keys, outer = [s[-1] for s in steps], steps[0][:-1]
    if any(s[:-1] != outer for s in steps) or len({key.lower() for key in keys}) < len(keys):
        return None
    ws = r"[ \t\r\n]*+"
    pattern = "".join(rf'(?:"{key}"{ws}:{ws}(?:{_PLAIN[kind]}|null){ws}(?:,{ws}(?=")|(?=\}})))?+' for key, kind in zip(keys, kinds))
    schema = StructType([StructField(key, DoubleType() if kind == "double" else StringType()) for key, kind in zip(keys, kinds)])
    pattern = rf"\{{{ws}{pattern}\}}{ws}"
    for key in reversed(outer):
        pattern, schema = rf'\{{{ws}"{key}"{ws}:{ws}{pattern}\}}{ws}', StructType([StructField(key, schema)])
    return rf"\A{ws}{pattern}\z", schema, outer


def _whole(v: Column, text: Column, kind: str) -> Column:
    """The number in ``v``, of which ``text`` is the text, as an integer ``kind``; null if it has a fraction."""

    def checked(number: Column) -> Column:
        # The decimal keeps nine places; the text and the double show fractions beyond them.
        fraction = text.rlike(r"\.[0-9]*[1-9][0-9]*\s*\z") | (number["double"] != F.floor(number["double"]))
        return F.when((number["decimal"] == F.floor(number["decimal"])) & ~fraction, number["decimal"]).try_cast(kind)

    double, decimal = F.try_variant_get(v, "$", "double"), F.try_variant_get(v, "$", "decimal(38,9)")
    return let(F.struct(double.alias("double"), decimal.alias("decimal")), checked)


def _value(v: Column, t: Column, kind: str) -> Column:
    """``v``, a VARIANT of type ``t``, as a value of ``kind``; null if it is none."""
    text = F.try_variant_get(v, "$", "string")
    if kind == "string":
        return F.when(t == "STRING", text)
    usable = F.substring_index(t, "(", 1).isin(*_NUMERIC) | ((t == "STRING") & text.rlike(_NUMBER))
    if kind == "double":
        return F.when(usable, F.try_variant_get(v, "$", "double"))
    # Most integers are written as such and need no look at their text.
    return F.when(t == "BIGINT", F.try_variant_get(v, "$", kind)).when(usable, let(text, lambda x: _whole(v, x, kind)))


def _plain_value(name: str, kind: str) -> Column:
    """The value that ``from_json`` gave for a plain one; whole numbers may be written as 123.0 or as text there."""
    return F.col(name).try_cast("double").try_cast(kind) if kind in ("int", "bigint") else F.col(name)


def _is_bad(v: Column, t: Column, value: Column, kind: str) -> Column:
    """Whether something stands in ``v`` that is no value of ``kind``; an empty text is no number, but not bad."""
    blank = F.lit(False) if kind == "string" else (t == "STRING") & (F.try_variant_get(v, "$", "string") == "")
    return value.isNull() & (t != "VOID") & ~blank


def parse_json_records(
    df: DataFrame,
    text_col: str,
    fields: Sequence[tuple[str, DataType]],
    required: Sequence[str] = (),
    paths: Sequence[str] | None = None,
) -> DataFrame:
    """Add one typed column per field and ``_reason`` (NULL for a good record).

    ``required`` columns must be non-NULL after parsing.  ``paths`` optionally
    gives a JSON path per field, in field order (``$['a']['b'][1]``); by default
    each field is read from the top-level key of its own name.  A path list of
    another length is rejected before any data is read.

    What later columns use more than once is a column of its own, so that it is worked out once.
    """
    if paths is not None and len(paths) != len(fields):
        raise ValueError(f"{len(paths)} JSON paths for {len(fields)} columns")
    keep = list(df.columns)
    paths = [f"$['{name}']" for name, _ in fields] if paths is None else paths
    kinds = [_kind(kind) for _, kind in fields]
    at = range(len(fields))
    plain = _plain_record(paths, kinds)
    d = df.select(*keep, F.coalesce(F.col(text_col).rlike(plain[0]), F.lit(False)).alias("_plain") if plain else F.lit(False).alias("_plain"))
    text = F.concat(F.lit("["), F.col(text_col), F.lit("]"))
    read = F.when(F.col("_plain"), F.from_json(text_col, plain[1])) if plain else F.lit(None)
    d = d.select("*", read.alias("_j"), F.when(~F.col("_plain"), F.try_parse_json(text)).alias("_w"))
    one = F.schema_of_variant(F.variant_get("_w", "$[0]", "variant")).startswith("OBJECT") & F.variant_get("_w", "$[1]", "variant").isNull()
    framing = F.when(F.col("_plain"), None).when(F.col("_w").isNull(), F.lit("invalid_json")).when(~F.coalesce(one, F.lit(False)), F.lit("not_one_object"))
    d = d.select(*keep, "_plain", "_j", framing.alias("_framing"), *[F.variant_get("_w", f"$[0]{path[1:]}", "variant").alias(f"_v{i}") for i, path in enumerate(paths)])
    d = d.select("*", *[F.coalesce(F.schema_of_variant(f"_v{i}"), F.lit("VOID")).alias(f"_t{i}") for i in at])
    typed = [_value(F.col(f"_v{i}"), F.col(f"_t{i}"), kinds[i]) for i in at]
    if plain:
        typed = [F.when(F.col("_plain"), _plain_value(".".join(["_j", *plain[2], re.findall(r"\w+", paths[i])[-1]]), kinds[i])).otherwise(typed[i]) for i in at]
    d = d.select("*", *[typed[i].alias(f"_x{i}") for i in at])

    bad = [F.when(_is_bad(F.col(f"_v{i}"), F.col(f"_t{i}"), F.col(f"_x{i}"), kinds[i]), F.lit(f"bad_{fields[i][0]}")) for i in at]
    missing = [F.when(F.col(f"_x{i}").isNull(), F.lit(f"missing_{fields[i][0]}")) for i in at if fields[i][0] in required]
    typed = [F.col(f"_x{i}").alias(fields[i][0]) for i in at]
    out = F.struct(*[F.col(c) for c in keep], *typed, F.coalesce("_framing", *bad, *missing).alias(REASON))
    # The generator is an evaluation barrier: a later filter (good or bad
    # records) cannot be rewritten below it, so each record is parsed once.
    return d.select(F.inline(F.array(out)))


def fail_on_bad(parsed: DataFrame, what: str) -> DataFrame:
    """Keep good records, failing the running job on the first bad one (strict loads).

    The check runs inside the write's own tasks, so a strict load makes one
    pass and commits nothing when any record is bad.
    """
    guard = F.when(F.col(REASON).isNull(), F.lit(True)).otherwise(
        F.raise_error(F.concat(F.lit(f"bad {what}: "), F.col(REASON))).cast("boolean")
    )
    return parsed.where(guard)
