"""The warehouse job's building blocks, each runnable on its own over the staged tables.

Every block is the expression the star transforms and reports are made of:
the play filter, the catalog join, distinct rows, grouped counts, distinct
counts, conditional rates, top-k, calendar parts, rounding.  Each function
takes the staged events (and catalog) and returns a DataFrame; the SQL
constants beside them state the same result for DuckDB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunestar.functions.expressions import calendar_parts, is_play, rounded_percent, rounded_ratio, start_time_of
from tunestar.operators import star
from tunestar.plans.star_sql import STAR_CTES, ratio_sql

PLAYS_SQL = "SELECT * FROM play_log WHERE page = 'NextSong' AND userId IS NOT NULL"


def project_rename(events: DataFrame) -> DataFrame:
    """Select and rename: the listener columns of plays in warehouse names."""
    return star.plays(events).select(
        F.col("userId").alias("user_id"), F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"), "gender", "level",
    )


PROJECT_RENAME_SQL = "SELECT userId AS user_id, firstName AS first_name, lastName AS last_name, gender, level FROM (" + PLAYS_SQL + ")"


def filter_plays(events: DataFrame) -> DataFrame:
    return events.where(is_play())


FILTER_PLAYS_SQL = PLAYS_SQL


def filter_not_null(catalog: DataFrame) -> DataFrame:
    """Catalog records that carry an artist id."""
    return catalog.where(F.col("artist_id").isNotNull())


FILTER_NOT_NULL_SQL = "SELECT * FROM song_catalog WHERE artist_id IS NOT NULL"


def join_left_catalog(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each play with the ids of every exactly matching catalog record (NULL when none)."""
    return star.match_catalog(events, catalog).select("ts", "userId", "song", "artist", "length", "song_id", "artist_id")


JOIN_LEFT_CATALOG_SQL = """
SELECT p.ts, p.userId, p.song, p.artist, p.length, c.song_id, c.artist_id
FROM (""" + PLAYS_SQL + """) p LEFT JOIN song_catalog c
  ON p.song = c.title AND p.artist = c.artist_name AND p.length = c.duration
"""


def join_star(fact: DataFrame, songs: DataFrame, artists: DataFrame) -> DataFrame:
    """Fact rows inner-joined to songs and artists on the fact's own ids (repeated keys multiply)."""
    return fact.join(songs.drop("artist_id"), "song_id").join(artists.drop("location"), "artist_id").select(
        "start_time", "user_id", "song_id", "artist_id", "title", "duration", "name"
    )


JOIN_STAR_BROADCAST_SQL = STAR_CTES + """
SELECT f.start_time, f.user_id, f.song_id, f.artist_id, s.title, s.duration, a.name
FROM fact f JOIN songs s ON f.song_id = s.song_id JOIN artists a ON f.artist_id = a.artist_id
"""


def join_time(fact: DataFrame, time: DataFrame) -> DataFrame:
    return fact.join(time, "start_time").select("start_time", "user_id", "hour", "weekday")


JOIN_TIME_SQL = STAR_CTES + "SELECT f.start_time, f.user_id, t.hour, t.weekday FROM fact f JOIN time t ON f.start_time = t.start_time"


def distinct_rows(events: DataFrame) -> DataFrame:
    """Whole-row distinct of the listener tuples on plays (NULLs compare equal)."""
    return project_rename(events).distinct()


DISTINCT_ROWS_SQL = "SELECT DISTINCT * FROM (" + PROJECT_RENAME_SQL + ")"


def count_rows(events: DataFrame) -> DataFrame:
    return events.agg(F.count(F.lit(1)).alias("row_count"))


COUNT_ROWS_SQL = "SELECT COUNT(*) AS row_count FROM play_log"


def group_count(events: DataFrame) -> DataFrame:
    return events.groupBy("page").agg(F.count(F.lit(1)).alias("rows"))


GROUP_COUNT_SQL = "SELECT page, COUNT(*) AS rows FROM play_log GROUP BY page"


def count_distinct(events: DataFrame) -> DataFrame:
    return star.plays(events).groupBy("level").agg(F.count_distinct("userId").alias("listeners"))


COUNT_DISTINCT_SQL = "SELECT level, COUNT(DISTINCT userId) AS listeners FROM (" + PLAYS_SQL + ") GROUP BY level"


def multi_count_distinct(fact: DataFrame) -> DataFrame:
    return fact.groupBy("level").agg(
        F.count_distinct("song_id").alias("songs"), F.count_distinct("user_id").alias("listeners")
    )


MULTI_COUNT_DISTINCT_SQL = STAR_CTES + "SELECT level, COUNT(DISTINCT song_id) AS songs, COUNT(DISTINCT user_id) AS listeners FROM fact GROUP BY level"


def group_avg(events: DataFrame) -> DataFrame:
    return star.plays(events).groupBy("level").agg(F.avg("length").alias("avg_length"))


GROUP_AVG_SQL = "SELECT level, AVG(length) AS avg_length FROM (" + PLAYS_SQL + ") GROUP BY level"


def conditional_rate(fact: DataFrame) -> DataFrame:
    """Percentage of fact rows with a catalog match, to one decimal, per level."""
    return fact.groupBy("level").agg(
        rounded_percent(F.count_if(F.col("song_id").isNotNull()), F.count(F.lit(1))).alias("match_rate_percent")
    )


CONDITIONAL_RATE_SQL = STAR_CTES + f"SELECT level, {ratio_sql('100 * COUNT(song_id)', 'COUNT(*)', 1)} AS match_rate_percent FROM fact GROUP BY level"


def having_filter(fact: DataFrame, min_users: int = 2) -> DataFrame:
    """Every location group with at least ``min_users`` listeners (no top-k cut)."""
    g = fact.where(F.col("location").isNotNull()).groupBy("location").agg(
        F.count_distinct("user_id").alias("unique_users"), F.count(F.lit(1)).alias("total_plays")
    )
    return g.where(F.col("unique_users") >= min_users)


HAVING_FILTER_SQL = STAR_CTES + """
SELECT location, COUNT(DISTINCT user_id) AS unique_users, COUNT(*) AS total_plays FROM fact
WHERE location IS NOT NULL GROUP BY location HAVING COUNT(DISTINCT user_id) >= 2
"""


def order_by(fact: DataFrame) -> DataFrame:
    """Plays per level, ascending with NULLs last."""
    return fact.groupBy("level").agg(F.count(F.lit(1)).alias("plays")).orderBy(F.col("level").asc_nulls_last())


ORDER_BY_SQL = STAR_CTES + "SELECT level, COUNT(*) AS plays FROM fact GROUP BY level ORDER BY level NULLS LAST"


def top_k(fact: DataFrame, k: int = 10) -> DataFrame:
    """The k locations with most plays (ties by location)."""
    g = fact.groupBy("location").agg(F.count(F.lit(1)).alias("plays"))
    return g.orderBy(F.col("plays").desc(), F.col("location").asc_nulls_first()).limit(k)


TOP_K_SQL = STAR_CTES + "SELECT location, COUNT(*) AS plays FROM fact GROUP BY location ORDER BY plays DESC, location NULLS FIRST LIMIT 10"


def epoch_ms_to_timestamp(events: DataFrame) -> DataFrame:
    return events.select("ts", start_time_of("ts").alias("start_time"))


EPOCH_MS_TO_TIMESTAMP_SQL = "SELECT ts, make_timestamp((ts // 1000) * 1000000) AS start_time FROM play_log"


def calendar(events: DataFrame) -> DataFrame:
    """Every distinct play second with hour, day, ISO week, month, year and weekday (0 = Sunday)."""
    return star.plays(events).select(start_time_of("ts").alias("start_time")).distinct().select(
        "start_time", *calendar_parts("start_time")
    )


def extract_part(events: DataFrame, part: str) -> DataFrame:
    return calendar(events).select("start_time", part)


def _part_sql(part: str, expr: str) -> str:
    return ("SELECT DISTINCT make_timestamp((ts // 1000) * 1000000) AS start_time, "
            f"CAST({expr}(make_timestamp((ts // 1000) * 1000000)) AS INTEGER) AS {part} FROM (" + PLAYS_SQL + ")")


EXTRACT_HOUR_SQL = _part_sql("hour", "hour")
EXTRACT_DAY_SQL = _part_sql("day", "day")
EXTRACT_WEEK_SQL = _part_sql("week", "weekofyear")
EXTRACT_MONTH_SQL = _part_sql("month", "month")
EXTRACT_YEAR_SQL = _part_sql("year", "year")
EXTRACT_WEEKDAY_SQL = _part_sql("weekday", "dayofweek")


def float_ratio(fact: DataFrame) -> DataFrame:
    """Plays per listener per level as an unrounded double."""
    g = fact.groupBy("level").agg(F.count(F.lit(1)).alias("plays"), F.count_distinct("user_id").alias("users"))
    return g.select("level", (F.col("plays").cast("double") / F.col("users")).alias("plays_per_user"))


FLOAT_RATIO_SQL = STAR_CTES + "SELECT level, CAST(COUNT(*) AS DOUBLE) / COUNT(DISTINCT user_id) AS plays_per_user FROM fact GROUP BY level"


def round_value(fact: DataFrame) -> DataFrame:
    """Plays per listener per level rounded half away from zero to two decimals."""
    g = fact.groupBy("level").agg(F.count(F.lit(1)).alias("plays"), F.count_distinct("user_id").alias("users"))
    return g.select("level", rounded_ratio("plays", "users").alias("plays_per_user"))


ROUND_VALUE_SQL = STAR_CTES + f"SELECT level, {ratio_sql('COUNT(*)', 'COUNT(DISTINCT user_id)')} AS plays_per_user FROM fact GROUP BY level"


def case_when(fact: DataFrame) -> DataFrame:
    """1.0 for fact rows with a catalog match, else 0.0, summed per level."""
    flag = F.when(F.col("song_id").isNotNull(), F.lit(1.0)).otherwise(F.lit(0.0))
    return fact.groupBy("level").agg(F.sum(flag).alias("matched"))


CASE_WHEN_SQL = STAR_CTES + "SELECT level, SUM(CASE WHEN song_id IS NOT NULL THEN CAST(1 AS DOUBLE) ELSE CAST(0 AS DOUBLE) END) AS matched FROM fact GROUP BY level"
