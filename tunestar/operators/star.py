"""Star-schema transforms: staging rows in, star-table rows out.

Each builder is a pure DataFrame function, so a pipeline can write its result,
a report can consume it directly, and Catalyst prunes whatever columns a caller
does not read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunestar.functions.expressions import calendar_parts, is_play, start_time_of

FACT_COLUMNS = (
    "songplay_id", "start_time", "user_id", "level", "song_id", "artist_id",
    "session_id", "location", "user_agent",
)


def plays(events: DataFrame) -> DataFrame:
    """Song plays: NextSong events of a known listener; repeated rows stay."""
    return events.where(is_play())


def match_catalog(events: DataFrame, catalog: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every play, left-joined to each catalog record with equal title, artist and duration.

    ``keep`` names extra event columns to carry along.  Equality is exact (case, blanks and Unicode form matter) and NULL never
    matches.  Repeated plays and repeated catalog records both multiply.
    The catalog is broadcast only when Spark's size estimate allows it; beyond
    that it is a sort-merge join whose skewed partitions (a hit song) adaptive
    execution splits.
    """
    return join_catalog(plays(events), catalog, keep)


def join_catalog(play_rows: DataFrame, catalog: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The catalog join of :func:`match_catalog` for rows already filtered to plays."""
    p = play_rows.select(
        *keep, "ts", "userId", "level", "sessionId", "location", "userAgent", "song", "artist", "length"
    )
    c = catalog.select(
        F.col("title").alias("_title"),
        F.col("artist_name").alias("_artist_name"),
        F.col("duration").alias("_duration"),
        "song_id",
        "artist_id",
    )
    cond = (
        (p["song"] == c["_title"])
        & (p["artist"] == c["_artist_name"])
        & (p["length"] == c["_duration"])
    )
    return p.join(c, cond, "left")


def fact_id(offset: int | Column = 0) -> Column:
    """A unique 64-bit id per row of one write: partition index and row position.

    ``offset`` (the table's current maximum id plus one) keeps ids unique across
    appends.  A recomputed partition reuses its own id range, so retries after
    a lost executor cannot collide with other partitions.
    """
    off = offset if isinstance(offset, Column) else F.lit(int(offset)).cast("long")
    return F.monotonically_increasing_id() + off


def build_songplays(events: DataFrame, catalog: DataFrame, id_offset: int | Column = 0) -> DataFrame:
    """The song-play fact: one row per (play, matching catalog record), or one unmatched row."""
    j = match_catalog(events, catalog)
    return j.select(
        fact_id(id_offset).alias("songplay_id"),
        start_time_of("ts").alias("start_time"),
        F.col("userId").cast("long").alias("user_id"),
        "level",
        "song_id",
        "artist_id",
        F.col("sessionId").cast("long").alias("session_id"),
        "location",
        F.col("userAgent").alias("user_agent"),
    )


def fact_rows(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """The fact without its surrogate id, for reports that never read it."""
    return build_songplays(events, catalog).drop("songplay_id")


def build_users(events: DataFrame) -> DataFrame:
    """Distinct listener attribute tuples seen on plays (NULLs compare equal)."""
    return (
        plays(events)
        .select(
            F.col("userId").cast("long").alias("user_id"),
            F.col("firstName").alias("first_name"),
            F.col("lastName").alias("last_name"),
            "gender",
            "level",
        )
        .distinct()
    )


def build_songs(catalog: DataFrame) -> DataFrame:
    """Distinct song records of the whole catalog, played or not."""
    return (
        catalog.where(F.col("song_id").isNotNull())
        .select("song_id", "title", "artist_id", F.col("year").cast("int"), F.col("duration").cast("double"))
        .distinct()
    )


def build_artists(catalog: DataFrame) -> DataFrame:
    """Distinct artist records of the whole catalog; one id may have several rows."""
    return (
        catalog.where(F.col("artist_id").isNotNull())
        .select(
            "artist_id",
            F.col("artist_name").alias("name"),
            F.col("artist_location").alias("location"),
            F.col("artist_latitude").alias("latitude"),
            F.col("artist_longitude").alias("longitude"),
        )
        .distinct()
    )


def build_time(songplays: DataFrame) -> DataFrame:
    """Each distinct play start second with its UTC calendar parts."""
    return songplays.select("start_time").distinct().select("start_time", *calendar_parts("start_time"))


# Reference SQL (DuckDB, over play_log and song_catalog views) for the dimension builds.
BUILD_USERS_SQL = """
SELECT DISTINCT userId AS user_id, firstName AS first_name, lastName AS last_name, gender, level
FROM play_log WHERE page = 'NextSong' AND userId IS NOT NULL
"""

BUILD_SONGS_SQL = """
SELECT DISTINCT song_id, title, artist_id, year, duration FROM song_catalog WHERE song_id IS NOT NULL
"""

BUILD_ARTISTS_SQL = """
SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location,
       artist_latitude AS latitude, artist_longitude AS longitude
FROM song_catalog WHERE artist_id IS NOT NULL
"""
