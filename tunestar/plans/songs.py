"""Which catalog records stand for the same song, and which one a play most likely meant."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunestar.functions.expressions import normalized_text
from tunestar.operators.components import connected_components
from tunestar.operators.sequences import forward_fill
from tunestar.operators.star import plays
from tunestar.session import stored


def canonical_songs(catalog: DataFrame) -> DataFrame:
    """The smallest song id that stands for the same song as each ``song_id``, and how many do.

    Two ids are linked by records of equal title and equal artist id or artist name, whatever the case,
    Unicode form and surrounding white space; links carry on.  Every id is linked to the smallest one with its
    title and artist only, so a title shared by many records makes no pairs.  Records without id are left out.
    """
    records = catalog.where(F.col("song_id").isNotNull()).select("song_id", "title", "artist_id", "artist_name").distinct()
    titled = stored(records.select("song_id", normalized_text("title").alias("title"), "artist_id", normalized_text("artist_name").alias("name")), "titles")
    links = None
    for artist in ("artist_id", "name"):
        known = titled.where(F.col("title").isNotNull() & F.col(artist).isNotNull()).select("song_id", "title", artist).distinct()
        first = known.groupBy("title", artist).agg(F.min("song_id").alias("b"))
        linked = known.join(first, ["title", artist]).select(F.col("song_id").alias("a"), "b")
        links = linked if links is None else links.unionByName(linked)
    roots = connected_components(links).withColumnRenamed("id", "song_id")
    songs = titled.select("song_id").distinct().join(roots, "song_id", "left")
    songs = songs.select("song_id", F.coalesce("root", "song_id").alias("canonical_song_id"))
    sizes = songs.groupBy("canonical_song_id").agg(F.count(F.lit(1)).alias("group_size"))
    return songs.join(sizes, "canonical_song_id").select("song_id", "canonical_song_id", "group_size")


def recover_unmatched_songs(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """The catalog record closest in duration to each distinct unmatched play, among those of its title and artist.

    Titles and names are compared whatever the case, Unicode form and surrounding white space.  Durations and
    played lengths of a title are put in one order, in which each length sees the next duration on either
    side, so a title that many records share makes no pairs.  Equal gaps go to the smallest song id, then artist id.
    """
    song = ["song", "artist", "length"]
    exact = catalog.select(F.col("title").alias("song"), F.col("artist_name").alias("artist"), F.col("duration").alias("length")).distinct()
    wanted = plays(events).where(" AND ".join(f"{c} IS NOT NULL" for c in song)).join(exact, song, "left_anti")
    wanted = wanted.groupBy(*song).agg(F.count(F.lit(1)).alias("plays"))
    record = F.struct(F.col("duration"), "song_id", "artist_id")
    records = catalog.where("title IS NOT NULL AND artist_name IS NOT NULL AND duration IS NOT NULL").select(
        normalized_text("title").alias("title"), normalized_text("artist_name").alias("name"), F.col("duration").alias("at"), record.alias("record")
    )
    records = records.groupBy("title", "name", "at").agg(F.min("record").alias("record"))
    asked = wanted.select(normalized_text("song").alias("title"), normalized_text("artist").alias("name"), F.col("length").alias("at"), *song, "plays")
    # Titles nobody asks for take no part.
    records = records.join(asked.select("title", "name").distinct(), ["title", "name"], "left_semi")
    line = stored(asked.unionByName(records, allowMissingColumns=True).withColumn("back", -F.col("at")), "durations")
    line = forward_fill(line, ["title", "name"], ["at"], "record", "at", "below", chunk_ms=10)
    line = forward_fill(line, ["title", "name"], ["back"], "record", "back", "above", chunk_ms=10)
    gaps = [
        F.when(F.col(side).isNotNull(), F.struct(F.abs(F.col(side)["duration"] - F.col("length")).alias("gap"), F.col(side)["song_id"].alias("song_id"), F.col(side)["artist_id"].alias("artist_id")))
        for side in ("below", "above")
    ]
    found = line.where("plays IS NOT NULL").withColumn("best", F.least(*gaps)).where("best IS NOT NULL")
    return found.select(*song, "plays", "best.song_id", "best.artist_id", F.col("best.gap").alias("duration_gap"))


RECOVER_UNMATCHED_SONGS_SQL = r"""
WITH u AS (
  SELECT song, artist, length, count(*) AS plays FROM play_log p
  WHERE page = 'NextSong' AND userId IS NOT NULL AND song IS NOT NULL AND artist IS NOT NULL AND length IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM song_catalog c WHERE c.title = p.song AND c.artist_name = p.artist AND c.duration = p.length)
  GROUP BY ALL
), c AS (
  SELECT song_id, artist_id, duration, lower(trim(nfc_normalize(title), E' \t\n\r')) AS t, lower(trim(nfc_normalize(artist_name), E' \t\n\r')) AS a
  FROM song_catalog
)
SELECT song, artist, length, plays, song_id, artist_id, abs(duration - length) AS duration_gap
FROM u JOIN c ON t = lower(trim(nfc_normalize(song), E' \t\n\r')) AND a = lower(trim(nfc_normalize(artist), E' \t\n\r'))
QUALIFY row_number() OVER (PARTITION BY song, artist, length ORDER BY abs(duration - length), song_id, artist_id) = 1
"""
