"""Correcting the stored fact when catalog records arrive after the plays they describe."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunestar.operators import star
from tunestar.plans.warehouse import Warehouse
from tunestar.session import stored

_PLAY = ["start_time", "user_id", "level", "session_id", "location", "user_agent"]
_SONG = ["song", "artist", "length"]


def _described(catalog: DataFrame) -> DataFrame:
    """What a play must carry to match a record of ``catalog``."""
    return catalog.select(F.col("title").alias("song"), F.col("artist_name").alias("artist"), F.col("duration").alias("length")).distinct()


def rematch_plays(wh: Warehouse, events: DataFrame, known: DataFrame, arrived: DataFrame) -> None:
    """Bring ``songplays`` to what it would be had the ``arrived`` catalog records been there from the start.

    ``events`` and ``known`` are what the fact was built from.  Only plays that match an arrived record
    change: each gains a row for every such record, and loses its unmatched row if no record was
    known.  All other rows keep their ids, and only inserts that lose a row are written anew.  Records
    with neither a song id nor an artist id change nothing.
    """
    known, arrived = (c.where("song_id IS NOT NULL OR artist_id IS NOT NULL") for c in (known, arrived))
    first_match = star.plays(events).join(_described(arrived), _SONG, "left_semi").join(_described(known), _SONG, "left_anti")
    # Plays that are alike in all that the fact keeps have unmatched rows that are alike too: as many go as found a record.
    count = star.fact_rows(first_match, arrived.where("false")).groupBy(*_PLAY).agg(F.count(F.lit(1)).alias("n"))
    rows = wh.table_with_batches("songplays")
    unmatched = rows.where("song_id IS NULL AND artist_id IS NULL")
    place = F.row_number().over(Window.partitionBy(*_PLAY).orderBy("songplay_id"))
    among = unmatched.join(count.toDF(*[f"_{c}" for c in _PLAY], "n"), [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in _PLAY])
    gone = stored(among.withColumn("place", place).where("place <= n").select("songplay_id", "batch"), "rematched")

    touched = [r.batch for r in gone.select("batch").distinct().collect()]
    matches = star.fact_rows(events, arrived).where("song_id IS NOT NULL OR artist_id IS NOT NULL")
    written = [wh.write_batch("songplays", matches, "songplay_id")]
    if touched:
        written += wh.write_changed("songplays", rows.where(F.col("batch").isin(touched)).join(gone.select("songplay_id"), "songplay_id", "left_anti"))
    wh.commit(written, replaced=[("songplays", batch) for batch in touched])


def rows_by_day(songplays: DataFrame, suffix: str) -> DataFrame:
    """Fact rows, and those with a song, per UTC day of their start."""
    return songplays.groupBy(F.to_date("start_time").alias("day")).agg(
        F.count(F.lit(1)).alias(f"rows_{suffix}"), F.count("song_id").alias(f"matched_{suffix}")
    )


# For records that arrive late when their file lies in a folder named by a letter from A to F.
REMATCH_LATE_CATALOG_SQL = """
WITH p AS (SELECT epoch_ms(ts)::DATE AS day, song, artist, length FROM play_log WHERE page = 'NextSong' AND userId IS NOT NULL),
c AS (SELECT *, regexp_matches(src_file, '^song_data/[A-F]') AS late FROM song_catalog),
b AS (
  SELECT day, count(*) AS rows_before, count(song_id) AS matched_before
  FROM p LEFT JOIN c ON title = song AND artist_name = artist AND duration = length AND NOT late GROUP BY day
), a AS (
  SELECT day, count(*) AS rows_after, count(song_id) AS matched_after
  FROM p LEFT JOIN c ON title = song AND artist_name = artist AND duration = length GROUP BY day
)
SELECT day, rows_before, matched_before, rows_after, matched_after FROM b JOIN a USING (day)
"""
