"""Looking into raw JSON text of unknown shape: the objects of a line, and the paths that occur in files."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

_BLANK = " \t\n\r"


def _no_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


# Numbers are only told from other values, so they may have any size.
_DECODER = json.JSONDecoder(parse_int=float, parse_float=float, parse_constant=_no_constant)
_KINDS = {dict: "object", list: "array", str: "string", bool: "boolean", float: "number", type(None): "null"}


def _split(text: str | None) -> list[str] | None:
    found, at = [], 0
    text = (text or "").strip(_BLANK)
    while at < len(text):
        try:
            value, end = _DECODER.raw_decode(text, at)
        except (ValueError, RecursionError):
            return None
        if not isinstance(value, dict):
            return None
        found.append(text[at:end])
        at = end + len(text[end:]) - len(text[end:].lstrip(_BLANK))
    return found


@F.pandas_udf(ArrayType(StringType()))
def objects_of(texts: pd.Series) -> pd.Series:
    """The JSON objects that a text consists of, each as written; null if there is anything else but white space."""
    return texts.map(_split)


def _paths(text: str | None) -> set[tuple[str, str]]:
    if not (text or "").strip():
        return {("$", "blank")}
    objects = _split(text)
    if objects is None or len(objects) != 1:
        return {("$", "unreadable")}
    found, open_values = set(), [("$", _DECODER.decode(objects[0]))]
    while open_values:
        path, value = open_values.pop()
        found.add((path, _KINDS[type(value)]))
        if isinstance(value, dict):
            open_values += [(f"{path}['{key}']", inner) for key, inner in value.items()]
    return found


def json_paths(texts: DataFrame) -> DataFrame:
    """Every path in ``texts`` (columns ``source`` and ``text``) with the kinds of value found there.

    ``records`` counts the texts.  The path ``$`` stands for the text itself: ``object``, ``blank`` or
    ``unreadable``, which is all that isn't exactly one JSON object or is nested about a thousand levels deep.
    Objects are entered, arrays are not.  A null text is blank; of a repeated key the last value counts.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = Counter((source, *p) for source, text in zip(batch["source"], batch["text"]) for p in _paths(text))
            # Half of an escaped surrogate pair can't be stored as text.
            rows = [(source, path.encode("utf-8", "replace").decode(), kind, n) for (source, path, kind), n in found.items()]
            yield pd.DataFrame(rows, columns=["source", "path", "value_type", "records"])

    counts = texts.select("source", "text").mapInPandas(count, "source string, path string, value_type string, records long")
    return counts.groupBy("source", "path", "value_type").agg(F.sum("records").alias("records"))
