"""Events recovered from quarantined log lines that hold several whole events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunestar.plans.warehouse import Warehouse
from tunestar.session import stored
from tunestar.sources import loaders
from tunestar.sources.json_objects import objects_of
from tunestar.sources.json_records import REASON


def events_in_bad_lines(bad: DataFrame) -> DataFrame:
    """The events of lines that consist of two or more JSON objects, each a good event by itself.

    Returns the event columns, ``src_file``, ``line_no`` and ``object_no`` (from 0).  A line with any bad
    object gives no rows.
    """
    several = bad.select("src_file", "line_no", objects_of("line").alias("objects")).where(F.size("objects") > 1)
    objects = several.select("src_file", "line_no", F.size("objects").alias("of"), F.posexplode("objects").alias("object_no", "line"))
    # The parser keeps one number for each line: it gets a line for each object.
    place = F.struct("line_no", "object_no", "of")
    parsed = stored(loaders.parse_event_lines(objects.select("src_file", place.alias("line_no"), "line")), "recovered-objects")
    good = parsed.where(F.col(REASON).isNull()).select(*loaders.EVENT_COLUMNS, "src_file", "line_no.*")
    whole = good.groupBy("src_file", "line_no", "of").agg(F.count("*").alias("n")).where("n = of").select("src_file", "line_no")
    return good.drop("of").join(whole, ["src_file", "line_no"], "left_semi").select(*loaders.EVENT_COLUMNS, "src_file", "line_no", "object_no")


def recover_quarantined_lines(wh: Warehouse) -> DataFrame:
    """Move such events from the quarantine to the staged log, in one commit; returns them.

    Recovered lines leave the quarantine, so a second run finds nothing.  All others stay as they are.
    """
    rows = wh.table_with_batches("event_quarantine")
    events = stored(events_in_bad_lines(rows), "recovered-events")
    lines = events.select("src_file", "line_no").distinct()
    # One row for each load with a line to take out.
    touched = [r["batch"] for r in rows.join(lines, ["src_file", "line_no"], "left_semi").select("batch").distinct().collect()]
    if touched:
        left = rows.where(F.col("batch").isin(touched)).join(lines, ["src_file", "line_no"], "left_anti")
        written = [wh.write_batch("staging_events", events), *wh.write_changed("event_quarantine", left)]
        wh.commit(written, replaced=[("event_quarantine", batch) for batch in touched])
    return events
