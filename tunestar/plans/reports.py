"""Listening reports over the star schema.

Every report aggregates the fact before it meets a dimension: the fact is
grouped to (key, user) counts with map-side partial aggregation, so a hit song
or a heavy listener never pushes its raw rows through one join task, and the
dimension join sees one row per group instead of one per play.  Join
multiplicity is preserved by summing the partial counts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tunestar.functions.expressions import rounded_percent, rounded_ratio, week_monday
from tunestar.operators.star import build_songplays, plays
from tunestar.plans.star_sql import STAR_CTES, ratio_sql


def _user_counts(fact: DataFrame, *keys: str) -> DataFrame:
    """Fact rows counted per (keys, user_id): the pre-aggregate every report starts from."""
    return fact.groupBy(*keys, "user_id").agg(F.count(F.lit(1)).alias("n"))


def top_songs(fact: DataFrame, songs: DataFrame, artists: DataFrame, k: int = 10) -> DataFrame:
    """Most played (title, artist name, duration) groups over matched plays."""
    per_key = fact.where(F.col("song_id").isNotNull() & F.col("artist_id").isNotNull()).groupBy(
        "song_id", "artist_id"
    ).agg(F.count(F.lit(1)).alias("n"))
    joined = per_key.join(songs.select("song_id", "title", "duration"), "song_id").join(
        artists.select("artist_id", "name"), "artist_id"
    )
    grouped = joined.groupBy("title", "name", "duration").agg(F.sum("n").alias("play_count"))
    return (
        grouped.orderBy(F.col("play_count").desc(), "title", "name", "duration")
        .limit(k)
        .select(
            "title",
            F.col("name").alias("artist_name"),
            "play_count",
            F.round("duration", 2).alias("avg_duration_seconds"),
        )
    )


TOP_SONGS_SQL = STAR_CTES + """
SELECT s.title, a.name AS artist_name, COUNT(*) AS play_count,
       CAST(round(CAST(CAST(s.duration AS VARCHAR) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS avg_duration_seconds
FROM fact f JOIN songs s ON f.song_id = s.song_id JOIN artists a ON f.artist_id = a.artist_id
GROUP BY s.title, a.name, s.duration
ORDER BY play_count DESC, s.title, a.name, s.duration
LIMIT 10
"""


def usage_by_hour(fact: DataFrame, time: DataFrame) -> DataFrame:
    """Plays, listeners and plays per listener for each UTC hour of day with plays."""
    per_second = _user_counts(fact, "start_time")
    joined = per_second.join(time.select("start_time", "hour"), "start_time")
    g = joined.groupBy("hour").agg(
        F.sum("n").alias("total_plays"), F.count_distinct("user_id").alias("unique_users")
    )
    return g.select(
        "hour", "total_plays", "unique_users",
        rounded_ratio("total_plays", "unique_users").alias("avg_plays_per_user"),
    ).orderBy("hour")


USAGE_BY_HOUR_SQL = STAR_CTES + f"""
SELECT t.hour, COUNT(*) AS total_plays, COUNT(DISTINCT f.user_id) AS unique_users,
       {ratio_sql('COUNT(*)', 'COUNT(DISTINCT f.user_id)')} AS avg_plays_per_user
FROM fact f JOIN time t ON f.start_time = t.start_time
GROUP BY t.hour ORDER BY t.hour
"""


def engagement_by_level(fact: DataFrame) -> DataFrame:
    """Free against paid: plays, listeners, plays per listener and catalog match rate."""
    g = fact.groupBy("level").agg(
        F.count(F.lit(1)).alias("total_plays"),
        F.count_distinct("user_id").alias("total_users"),
        F.count_if(F.col("song_id").isNotNull()).alias("_matched"),
    )
    return g.select(
        "level", "total_plays", "total_users",
        rounded_ratio("total_plays", "total_users").alias("avg_plays_per_user"),
        rounded_percent("_matched", "total_plays").alias("match_rate_percent"),
    ).orderBy(F.col("level").asc_nulls_last())


ENGAGEMENT_BY_LEVEL_SQL = STAR_CTES + f"""
SELECT level, COUNT(*) AS total_plays, COUNT(DISTINCT user_id) AS total_users,
       {ratio_sql('COUNT(*)', 'COUNT(DISTINCT user_id)')} AS avg_plays_per_user,
       {ratio_sql('100 * COUNT(song_id)', 'COUNT(*)', 1)} AS match_rate_percent
FROM fact GROUP BY level ORDER BY level
"""


def top_artists(
    fact: DataFrame, songs: DataFrame, artists: DataFrame, min_plays: int = 5, k: int = 15
) -> DataFrame:
    """Most played artist names (ids sharing a name merge) with at least ``min_plays`` plays."""
    per_key = fact.where(F.col("song_id").isNotNull() & F.col("artist_id").isNotNull()).groupBy(
        "song_id", "artist_id", "user_id"
    ).agg(F.count(F.lit(1)).alias("n"))
    joined = per_key.join(artists.select("artist_id", "name"), "artist_id").join(
        songs.select("song_id"), "song_id"
    )
    g = joined.groupBy("name").agg(
        F.sum("n").alias("total_plays"),
        F.count_distinct("song_id").alias("unique_songs"),
        F.count_distinct("user_id").alias("unique_listeners"),
    )
    return (
        g.where(F.col("total_plays") >= min_plays)
        .orderBy(F.col("total_plays").desc(), "name")
        .limit(k)
        .select(
            F.col("name").alias("artist_name"), "total_plays", "unique_songs", "unique_listeners",
            rounded_ratio("total_plays", "unique_songs").alias("avg_plays_per_song"),
        )
    )


TOP_ARTISTS_SQL = STAR_CTES + f"""
SELECT a.name AS artist_name, COUNT(*) AS total_plays, COUNT(DISTINCT s.song_id) AS unique_songs,
       COUNT(DISTINCT f.user_id) AS unique_listeners,
       {ratio_sql('COUNT(*)', 'COUNT(DISTINCT s.song_id)')} AS avg_plays_per_song
FROM fact f JOIN artists a ON f.artist_id = a.artist_id JOIN songs s ON f.song_id = s.song_id
GROUP BY a.name HAVING COUNT(*) >= 5
ORDER BY total_plays DESC, artist_name LIMIT 15
"""


def top_locations(fact: DataFrame, min_users: int = 2, k: int = 10) -> DataFrame:
    """Busiest listener locations ('' is a location of its own) with at least ``min_users`` listeners."""
    g = fact.where(F.col("location").isNotNull()).groupBy("location").agg(
        F.count_distinct("user_id").alias("unique_users"), F.count(F.lit(1)).alias("total_plays")
    )
    return (
        g.where(F.col("unique_users") >= min_users)
        .orderBy(F.col("total_plays").desc(), "location")
        .limit(k)
        .select(
            "location", "unique_users", "total_plays",
            rounded_ratio("total_plays", "unique_users").alias("avg_plays_per_user"),
        )
    )


TOP_LOCATIONS_SQL = STAR_CTES + f"""
SELECT location, COUNT(DISTINCT user_id) AS unique_users, COUNT(*) AS total_plays,
       {ratio_sql('COUNT(*)', 'COUNT(DISTINCT user_id)')} AS avg_plays_per_user
FROM fact WHERE location IS NOT NULL
GROUP BY location HAVING COUNT(DISTINCT user_id) >= 2
ORDER BY total_plays DESC, location LIMIT 10
"""

PERIODS = ("weekday", "day", "week", "month")


def usage_by_period(fact: DataFrame, time: DataFrame, periods: tuple[str, ...] = PERIODS) -> DataFrame:
    """Plays and listeners per value of several calendar parts, in one pass over the fact."""
    per_second = _user_counts(fact, "start_time").join(
        time.select("start_time", *periods), "start_time"
    )
    stacked = per_second.select(
        "user_id", "n",
        F.explode(F.array(*[F.struct(F.lit(p).alias("period"), F.col(p).cast("int").alias("value")) for p in periods])).alias("pv"),
    ).select("pv.period", "pv.value", "user_id", "n")
    g = stacked.groupBy("period", "value").agg(
        F.sum("n").alias("total_plays"), F.count_distinct("user_id").alias("unique_users")
    )
    return g.select(
        "period", "value", "total_plays", "unique_users",
        rounded_ratio("total_plays", "unique_users").alias("avg_plays_per_user"),
    )


USAGE_BY_PERIOD_SQL = STAR_CTES + f"""
, joined AS (SELECT f.user_id, t.* FROM fact f JOIN time t ON f.start_time = t.start_time)
, stacked AS (
    SELECT 'weekday' AS period, weekday AS value, user_id FROM joined
    UNION ALL SELECT 'day', day, user_id FROM joined
    UNION ALL SELECT 'week', week, user_id FROM joined
    UNION ALL SELECT 'month', month, user_id FROM joined
)
SELECT period, value, COUNT(*) AS total_plays, COUNT(DISTINCT user_id) AS unique_users,
       {ratio_sql('COUNT(*)', 'COUNT(DISTINCT user_id)')} AS avg_plays_per_user
FROM stacked GROUP BY period, value
"""


def _utc(t: dt.datetime) -> dt.datetime:
    return t.replace(tzinfo=dt.timezone.utc) if t.tzinfo is None else t


def _epoch_ms(t: dt.datetime) -> int:
    return int(_utc(t).timestamp() * 1000)


def plays_between(
    events: DataFrame,
    catalog: DataFrame,
    start: dt.datetime = dt.datetime(2026, 12, 24),
    end: dt.datetime = dt.datetime(2027, 1, 1),
) -> DataFrame:
    """Fact rows with start <= start_time < end (UTC), repeats kept.

    start_time is ts truncated to the second, so for whole-second bounds the
    range is also a range on ts: that filter reaches the event scan and is
    applied before the catalog join.
    """
    lo = _epoch_ms(start) // 1000 * 1000
    hi = -(-_epoch_ms(end) // 1000) * 1000
    narrowed = events.where((F.col("ts") >= lo) & (F.col("ts") < hi))
    fact = build_songplays(narrowed, catalog).drop("songplay_id")
    return plays_in_range(fact, start, end)


def plays_in_range(fact: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Half-open time-range filter over a stored fact table (sorted files skip row groups)."""
    return fact.where(
        (F.col("start_time") >= F.lit(_utc(start))) & (F.col("start_time") < F.lit(_utc(end)))
    )


PLAYS_BETWEEN_SQL = STAR_CTES + """
SELECT start_time, user_id, level, song_id, artist_id, session_id, location, user_agent
FROM fact WHERE start_time >= TIMESTAMP '2026-12-24 00:00:00' AND start_time < TIMESTAMP '2027-01-01 00:00:00'
"""


def hour_weekday_heatmap(fact: DataFrame) -> DataFrame:
    """Plays and listeners per (weekday 0 = Sunday, hour) cell."""
    return fact.groupBy(
        (F.dayofweek("start_time") - 1).alias("weekday"), F.hour("start_time").alias("hour")
    ).agg(F.count(F.lit(1)).alias("plays"), F.count_distinct("user_id").alias("unique_users"))


HOUR_WEEKDAY_HEATMAP_SQL = STAR_CTES + """
SELECT CAST(dayofweek(start_time) AS INTEGER) AS weekday, CAST(hour(start_time) AS INTEGER) AS hour,
       COUNT(*) AS plays, COUNT(DISTINCT user_id) AS unique_users
FROM fact GROUP BY 1, 2
"""


def catalog_match(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per UTC day: plays and plays that found at least one exact catalog record."""
    keys = catalog.select(
        F.col("title").alias("song"), F.col("artist_name").alias("artist"),
        F.col("duration").alias("length"), F.lit(True).alias("_hit"),
    ).dropna(subset=["song", "artist", "length"]).distinct()
    p = plays(events).select("ts", "song", "artist", "length")
    flagged = p.join(keys, ["song", "artist", "length"], "left")
    g = flagged.groupBy(F.to_date(F.timestamp_millis("ts")).alias("day")).agg(
        F.count(F.lit(1)).alias("plays"), F.count("_hit").alias("matched_plays")
    )
    return g.select(
        "day", "plays", "matched_plays",
        rounded_percent("matched_plays", "plays").alias("match_rate_percent"),
    )


CATALOG_MATCH_SQL = f"""
WITH keys AS (SELECT DISTINCT title, artist_name, duration FROM song_catalog),
p AS (
    SELECT CAST(make_timestamp(ts * 1000) AS DATE) AS day,
           EXISTS (SELECT 1 FROM keys k WHERE k.title = pl.song AND k.artist_name = pl.artist AND k.duration = pl.length) AS hit
    FROM play_log pl WHERE page = 'NextSong' AND userId IS NOT NULL
)
SELECT day, COUNT(*) AS plays, COUNT(*) FILTER (WHERE hit) AS matched_plays,
       {ratio_sql('100 * COUNT(*) FILTER (WHERE hit)', 'COUNT(*)', 1)} AS match_rate_percent
FROM p GROUP BY day
"""


def top_songs_per_day(fact: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most played catalog songs of each UTC day (ties by song_id)."""
    daily = fact.where(F.col("song_id").isNotNull()).groupBy(
        F.to_date("start_time").alias("day"), "song_id"
    ).agg(F.count(F.lit(1)).alias("plays"))
    w = Window.partitionBy("day").orderBy(F.col("plays").desc(), "song_id")
    return daily.select("day", F.row_number().over(w).alias("rank"), "song_id", "plays").where(
        F.col("rank") <= k
    )


TOP_SONGS_PER_DAY_SQL = STAR_CTES + """
SELECT day, CAST(rank AS INTEGER) AS rank, song_id, plays FROM (
    SELECT CAST(start_time AS DATE) AS day, song_id, COUNT(*) AS plays,
           row_number() OVER (PARTITION BY CAST(start_time AS DATE) ORDER BY COUNT(*) DESC, song_id) AS rank
    FROM fact WHERE song_id IS NOT NULL GROUP BY 1, 2
) WHERE rank <= 3
"""


def weekly_artist_rank_change(fact: DataFrame, k: int = 10) -> DataFrame:
    """Weekly top-k artist ids by plays, with each one's rank in the week before."""
    weekly = fact.where(F.col("artist_id").isNotNull()).groupBy(
        week_monday("start_time").alias("week_start"), "artist_id"
    ).agg(F.count(F.lit(1)).alias("plays"))
    w = Window.partitionBy("week_start").orderBy(F.col("plays").desc(), "artist_id")
    ranked = weekly.select("week_start", "artist_id", "plays", F.row_number().over(w).alias("rank")).where(
        F.col("rank") <= k
    )
    prev = ranked.select(
        F.date_add("week_start", 7).alias("week_start"), "artist_id", F.col("rank").alias("prev_rank")
    )
    return ranked.join(prev, ["week_start", "artist_id"], "left").select(
        "week_start", F.col("rank").cast("int").alias("rank"), "artist_id", "plays",
        F.col("prev_rank").cast("int").alias("prev_rank"),
    )


WEEKLY_ARTIST_RANK_CHANGE_SQL = STAR_CTES + """
, ranked AS (
    SELECT week_start, artist_id, plays, rank FROM (
        SELECT CAST(date_trunc('week', start_time) AS DATE) AS week_start, artist_id, COUNT(*) AS plays,
               row_number() OVER (PARTITION BY CAST(date_trunc('week', start_time) AS DATE)
                                  ORDER BY COUNT(*) DESC, artist_id) AS rank
        FROM fact WHERE artist_id IS NOT NULL GROUP BY 1, 2
    ) WHERE rank <= 10
)
SELECT r.week_start, CAST(r.rank AS INTEGER) AS rank, r.artist_id, r.plays, CAST(p.rank AS INTEGER) AS prev_rank
FROM ranked r LEFT JOIN ranked p ON p.artist_id = r.artist_id AND p.week_start = r.week_start - INTERVAL 7 DAY
"""


def plays_by_artist_region(fact: DataFrame, artists: DataFrame, cell_degrees: int = 10) -> DataFrame:
    """Plays by artist origin on a grid of ``cell_degrees``; several rows per artist id multiply."""
    per_artist = _user_counts(fact.where(F.col("artist_id").isNotNull()), "artist_id")
    located = artists.select(
        "artist_id",
        F.when(F.col("latitude").isNotNull() & F.col("longitude").isNotNull(),
               (F.floor(F.col("latitude") / cell_degrees) * cell_degrees).cast("int")).alias("lat_cell"),
        F.when(F.col("latitude").isNotNull() & F.col("longitude").isNotNull(),
               (F.floor(F.col("longitude") / cell_degrees) * cell_degrees).cast("int")).alias("lon_cell"),
    )
    joined = per_artist.join(located, "artist_id")
    return joined.groupBy("lat_cell", "lon_cell").agg(
        F.sum("n").alias("plays"),
        F.count_distinct("artist_id").alias("artists"),
        F.count_distinct("user_id").alias("listeners"),
    )


PLAYS_BY_ARTIST_REGION_SQL = STAR_CTES + """
, cells AS (
    SELECT artist_id,
           CASE WHEN latitude IS NOT NULL AND longitude IS NOT NULL THEN CAST(floor(latitude / 10) * 10 AS INTEGER) END AS lat_cell,
           CASE WHEN latitude IS NOT NULL AND longitude IS NOT NULL THEN CAST(floor(longitude / 10) * 10 AS INTEGER) END AS lon_cell
    FROM artists
)
SELECT c.lat_cell, c.lon_cell, COUNT(*) AS plays, COUNT(DISTINCT f.artist_id) AS artists,
       COUNT(DISTINCT f.user_id) AS listeners
FROM fact f JOIN cells c ON f.artist_id = c.artist_id
GROUP BY 1, 2
"""
