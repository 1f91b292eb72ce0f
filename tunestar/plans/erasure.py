"""Erasing listeners from every stored table that names them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunestar.plans.warehouse import Warehouse
from tunestar.schemas import LISTENER_COLUMNS


def cancelled_listeners(events: DataFrame) -> DataFrame:
    """Listeners (``user_id``) who confirmed that they cancel their account."""
    cancelled = events.where((F.col("page") == "Cancellation Confirmation") & F.col("userId").isNotNull())
    return cancelled.select(F.col("userId").alias("user_id")).distinct()


def erase_listeners(wh: Warehouse, listeners: DataFrame) -> tuple[DataFrame, list[str]]:
    """Take all rows of ``listeners`` (column ``user_id``) out of the warehouse's tables.

    Only the inserts that hold such a row are written anew, without it; other rows, those without
    a listener among them, keep their ids.  All tables change in one commit, then the old files are
    deleted.  Returns one row per table (``table_name``, ``rows_before``, ``rows_erased``,
    ``rows_after``) and the folders that an earlier run wrote, which the owner of the storage must remove.
    Raw lines set aside in quarantine are not searched.
    """
    # Kept in memory, their size is known, so that a few ids go to the rows and not all rows to the ids.
    ids = listeners.where(F.col("user_id").isNotNull()).select("user_id").distinct().persist()
    ids.count()
    counts, written, replaced = [], [], []
    for name, column in LISTENER_COLUMNS.items():
        if name not in wh.schemas:
            continue
        rows = wh.table_with_batches(name)
        same = F.col(column) == ids["user_id"] if column != "user_id" else "user_id"
        # One row for each insert with something to erase.
        found = rows.join(ids, same, "left_semi").groupBy("batch").count().collect()
        before, erased = wh.row_count(name), sum(n for _, n in found)
        counts.append((name, before, erased, before - erased))
        if found:
            touched = rows.where(F.col("batch").isin([batch for batch, _ in found]))
            written += wh.write_changed(name, touched.join(ids, same, "left_anti"))
            replaced += [(name, batch) for batch, _ in found]
    if replaced:
        wh.commit(written, replaced=replaced)
    ids.unpersist()
    left = wh.remove_files(replaced)
    return wh.spark.createDataFrame(counts, "table_name string, rows_before long, rows_erased long, rows_after long"), left
