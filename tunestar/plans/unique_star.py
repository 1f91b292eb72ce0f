"""A star schema whose declared primary keys hold: each play counts once, and no join multiplies rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunestar.operators import star
from tunestar.plans import dimensions, quality
from tunestar.plans.warehouse import Warehouse
from tunestar.schemas import PRIMARY_KEYS, STAR_TABLES


def _one_per_key(rows: DataFrame, key: str) -> DataFrame:
    """One whole row for each key, the smallest."""
    return rows.groupBy(key).agg(F.min(F.struct(*rows.columns)).alias("row")).select("row.*")


def load_unique_star(wh: Warehouse, events: DataFrame, catalog: DataFrame) -> None:
    """Add the five star tables, in one commit, with one row for each primary key.

    Plays that are equal but for their file are one play.  Of several catalog records that match it, the
    smallest (song id, artist id) is taken.  A NULL or repeated key, or a play whose ids are in no
    dimension, fails the load, and nothing of it is kept.
    """
    plays = star.plays(events).drop("src_file").distinct()
    ids = F.min(F.struct("song_id", "artist_id")).alias("ids")
    matches = catalog.groupBy("title", "artist_name", "duration").agg(ids).select("title", "artist_name", "duration", "ids.*")
    written = {"songplays": wh.write_batch("songplays", star.build_songplays(plays, matches), "songplay_id")}
    builds = {
        # Repeated plays don't change which row is the best, and telling them apart moves whole rows.
        "users": dimensions.best_user_rows(dimensions.user_candidates(events)).drop("updated_at"),
        "songs": _one_per_key(star.build_songs(catalog), "song_id"),
        "artists": _one_per_key(star.build_artists(catalog), "artist_id"),
        "time": star.build_time(wh.batch_rows(written["songplays"])),
    }
    written |= {name: wh.write_batch(name, rows) for name, rows in builds.items()}
    check_keys({name: wh.table(name).unionByName(wh.batch_rows(batch)) for name, batch in written.items()})
    wh.commit(written.values())


def check_keys(tables: dict[str, DataFrame]) -> None:
    """Raise an error if a primary key is NULL or repeated, or if a play's ids are in no dimension."""
    for name, key in PRIMARY_KEYS.items():
        if not tables[name].where(F.col(key).isNull()).isEmpty():
            raise ValueError(f"{name}.{key} is NULL in some rows")
    repeated = quality.audit_duplicate_keys(tables).first()
    if repeated:
        raise ValueError(f"{repeated['table_name']} has {repeated['row_count']} rows for key {repeated['key_value']}")
    plays = tables["songplays"]
    for name in STAR_TABLES[1:]:
        key = PRIMARY_KEYS[name]
        if not plays.where(F.col(key).isNotNull()).select(key).distinct().join(tables[name], key, "left_anti").isEmpty():
            raise ValueError(f"songplays holds a {key} that is not in {name}")


def play_details(wh: Warehouse) -> DataFrame:
    """Each stored play with the names of its listener, song and artist; unmatched plays have no song or artist."""
    users = wh.table("users").select("user_id", "first_name", "last_name")
    songs = wh.table("songs").select("song_id", "title")
    artists = wh.table("artists").select("artist_id", F.col("name").alias("artist_name"))
    named = wh.table("songplays").join(users, "user_id").join(songs, "song_id", "left").join(artists, "artist_id", "left")
    return named.select(
        "start_time", "user_id", "first_name", "last_name", "level", "session_id", "location", "song_id", "title", "artist_id", "artist_name"
    )


PLAY_DETAILS_SQL = """
WITH p AS (SELECT DISTINCT * EXCLUDE (src_file) FROM play_log WHERE page = 'NextSong' AND userId IS NOT NULL),
u AS (SELECT userId, firstName, lastName FROM p QUALIFY row_number() OVER (
        PARTITION BY userId ORDER BY ts DESC, (level = 'paid') DESC, firstName NULLS LAST, lastName NULLS LAST, gender NULLS LAST) = 1),
c AS (SELECT title, artist_name, duration, MIN({'s': song_id, 'a': artist_id}) AS ids FROM song_catalog GROUP BY ALL),
s AS (SELECT song_id, MIN(title) AS title FROM song_catalog GROUP BY ALL),
a AS (SELECT artist_id, MIN(artist_name) AS name FROM song_catalog GROUP BY ALL)
SELECT make_timestamp((p.ts // 1000) * 1000000), p.userId, u.firstName, u.lastName, p.level, p.sessionId, p.location,
       s.song_id, s.title, a.artist_id, a.name
FROM p JOIN u USING (userId) LEFT JOIN c ON c.title = p.song AND c.artist_name = p.artist AND c.duration = p.length
LEFT JOIN s ON s.song_id = c.ids.s LEFT JOIN a ON a.artist_id = c.ids.a
"""
