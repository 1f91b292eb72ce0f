"""Ordered operations per key that stay parallel when one key is huge.

A plain ``Window.partitionBy(key).orderBy(ts)`` puts every row of a key into
one task; with one listener holding a large share of all events that task
holds a large share of the data.  These operators window over (key, time
chunk) instead, and carry values across chunk boundaries through a per-chunk
summary (one row per key and chunk, so small), joined back on (key, chunk).
Results equal the plain per-key window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

HOUR_MS = 3_600_000
_CHUNK = "_chunk"


def _with_chunk(df: DataFrame, time_col: str, chunk_ms: int) -> DataFrame:
    return df.withColumn(_CHUNK, F.floor(F.col(time_col) / F.lit(chunk_ms)).cast("long"))


def _order_cols(order: Sequence[str | Column]) -> list[Column]:
    return [F.col(o) if isinstance(o, str) else o for o in order]


def with_neighbour(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    cols: Sequence[str],
    time_col: str,
    direction: str = "previous",
    chunk_ms: int = HOUR_MS,
) -> DataFrame:
    """Add ``previous_<c>`` (or ``next_<c>``) for each column ``c``: the value on the
    adjacent row of the same key in ``order``; NULL at the key's first (last) row.

    ``order`` must start with ``time_col`` (epoch milliseconds) so that chunks
    follow the order.  Key columns must not be NULL.
    """
    prefix = "previous_" if direction == "previous" else "next_"
    d = _with_chunk(df, time_col, chunk_ms)
    ordered = _order_cols(order)
    w = Window.partitionBy(*keys, _CHUNK).orderBy(*ordered)
    shift = F.lag if direction == "previous" else F.lead
    d = d.select(
        "*",
        *[shift(c).over(w).alias(f"_in_{c}") for c in cols],
        F.row_number().over(w).alias("_pos"),
        F.count(F.lit(1)).over(Window.partitionBy(*keys, _CHUNK)).alias("_size"),
    )
    # The boundary row of every chunk: its last row (for "previous") or first row (for "next").
    edge = F.struct(*[F.col(c) for c in cols])
    rank = F.struct(*ordered)
    summary = d.groupBy(*keys, _CHUNK).agg(
        (F.max_by(edge, rank) if direction == "previous" else F.min_by(edge, rank)).alias("_edge")
    )
    wc = Window.partitionBy(*keys).orderBy(_CHUNK)
    carry = summary.select(
        *keys, _CHUNK,
        (F.lag("_edge") if direction == "previous" else F.lead("_edge")).over(wc).alias("_carry"),
    )
    d = d.join(carry, [*keys, _CHUNK], "left")
    at_edge = (F.col("_pos") == 1) if direction == "previous" else (F.col("_pos") == F.col("_size"))
    out = d.select(
        *df.columns,
        *[
            F.when(at_edge, F.col(f"_carry.{c}")).otherwise(F.col(f"_in_{c}")).alias(f"{prefix}{c}")
            for c in cols
        ],
    )
    return out


def forward_fill(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str,
    time_col: str,
    out: str,
    chunk_ms: int = HOUR_MS,
    own: bool = True,
) -> DataFrame:
    """Add ``out``: the latest non-NULL ``value`` at or before each row of the same key.

    Rows that tie in ``order`` see each other's values.  Without ``own``, only rows
    before count; no two rows of a key may then tie.
    """
    d = _with_chunk(df, time_col, chunk_ms)
    ordered = _order_cols(order)
    running = Window.partitionBy(*keys, _CHUNK).orderBy(*ordered)
    if own:
        running = running.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    else:
        running = running.rowsBetween(Window.unboundedPreceding, -1)
    d = d.withColumn("_local", F.last(value, ignorenulls=True).over(running))
    # One summary row per (key, chunk): the chunk's last non-NULL value, or NULL.
    has = F.col(value).isNotNull()
    summary = d.groupBy(*keys, _CHUNK).agg(
        F.max_by(F.when(has, F.col(value)), F.when(has, F.struct(*ordered))).alias("_last")
    )
    before = Window.partitionBy(*keys).orderBy(_CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(*keys, _CHUNK, F.last("_last", ignorenulls=True).over(before).alias("_carry"))
    d = d.join(carry, [*keys, _CHUNK], "left")
    return d.select(*df.columns, F.coalesce(F.col("_local"), F.col("_carry")).alias(out))
