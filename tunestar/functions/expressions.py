"""Column expressions shared by the transforms and reports.

Everything here is a built-in Spark expression, so plans stay inside
whole-stage code generation.  The one exception is :func:`normalized_text`,
an Arrow-batched pandas UDF, because Spark has no Unicode normalization
function.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

__all__ = [
    "col_of",
    "is_play",
    "start_time_of",
    "ms_timestamp",
    "utc_day",
    "week_monday",
    "calendar_parts",
    "rounded_ratio",
    "rounded_percent",
    "platform_of",
    "normalized_text",
    "file_day",
    "let",
]


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_play(page: str = "page", user: str = "userId") -> Column:
    """A song play: a NextSong event of a known listener."""
    return (F.col(page) == F.lit("NextSong")) & F.col(user).isNotNull()


def start_time_of(ts: str | Column = "ts") -> Column:
    """Epoch milliseconds truncated toward zero to whole seconds, as a timestamp."""
    return F.timestamp_seconds(F.try_divide(col_of(ts), F.lit(1000)).cast("long"))


def ms_timestamp(ts: str | Column = "ts") -> Column:
    """Epoch milliseconds as a timestamp that keeps the milliseconds."""
    return F.timestamp_millis(col_of(ts))


def utc_day(ts: str | Column = "ts") -> Column:
    """UTC calendar date of an epoch-millisecond value (the session runs in UTC)."""
    return F.to_date(F.timestamp_millis(col_of(ts)))


def week_monday(t: str | Column) -> Column:
    """Monday of the ISO week holding a timestamp or date."""
    return F.to_date(F.date_trunc("week", col_of(t)))


def calendar_parts(t: str | Column = "start_time") -> list[Column]:
    """hour, day, ISO week, month, calendar year and weekday (0 = Sunday)."""
    c = col_of(t)
    return [
        F.hour(c).alias("hour"),
        F.dayofmonth(c).alias("day"),
        F.weekofyear(c).alias("week"),
        F.month(c).alias("month"),
        F.year(c).alias("year"),
        (F.dayofweek(c) - 1).alias("weekday"),
    ]


def rounded_ratio(num: str | Column, den: str | Column, digits: int = 2) -> Column:
    """num / den rounded half away from zero on the exact quotient.

    Integer arithmetic keeps the rounding exact: floor((2*num*10^k + den) / (2*den)) / 10^k
    for non-negative counts.  A zero denominator gives NULL.
    """
    scale = 10**digits
    n = col_of(num).cast("long")
    d = col_of(den).cast("long")
    q = F.floor(F.try_divide(n * (2 * scale) + d, d * 2)).cast("long")
    return F.when(d != 0, (q.cast("double") / F.lit(float(scale))))


def rounded_percent(num: str | Column, den: str | Column, digits: int = 1) -> Column:
    """100 * num / den, rounded like :func:`rounded_ratio`."""
    return rounded_ratio(col_of(num).cast("long") * 100, den, digits)


def platform_of(agent: str | Column = "userAgent") -> Column:
    """Client platform from a user-agent string; the first matching rule wins.

    Case-sensitive substring tests, in order:
    'iPhone' -> iOS, 'Windows NT' -> Windows, 'Macintosh' -> Mac, 'Linux' -> Linux;
    a missing agent is 'unknown' and anything else 'other'.
    """
    a = col_of(agent)
    return (
        F.when(a.isNull(), "unknown")
        .when(a.contains("iPhone"), "iOS")
        .when(a.contains("Windows NT"), "Windows")
        .when(a.contains("Macintosh"), "Mac")
        .when(a.contains("Linux"), "Linux")
        .otherwise("other")
    )


def file_day(path: str | Column = "src_file") -> Column:
    """The YYYY-MM-DD date written in a log file's name."""
    text = F.regexp_extract(col_of(path), r"(\d{4}-\d{2}-\d{2})[^/]*$", 1)
    return F.try_to_date(F.nullif(text, F.lit("")), "yyyy-MM-dd")


@F.pandas_udf(StringType())
def _nfc_trim_lower(s: pd.Series) -> pd.Series:
    return s.map(lambda v: None if v is None else unicodedata.normalize("NFC", v).strip().lower())


def normalized_text(c: str | Column) -> Column:
    """Unicode NFC, surrounding white space removed, lower case (Arrow-batched)."""
    return _nfc_trim_lower(col_of(c))


def let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]
