"""Features of listeners as they were at past moments, to train models that predict what came next."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunestar.functions.expressions import utc_day
from tunestar.session import stored

_DAY_MS = 86_400_000
_WEEK_MS = 7 * _DAY_MS
#: The first Monday after the epoch began.
_MONDAY_MS = 4 * _DAY_MS


def weekly_listener_features(events: DataFrame) -> DataFrame:
    """Activity of every listener before each Monday 00:00 UTC, from the first one after their first event.

    Snapshots end with the last Monday that the events reach.  Windows of 7 and 28 days are whole weeks, so
    events are first summed up by week.  An artist counts for the four weeks after a play: the week adds one to the
    next snapshot and takes it back from the fifth, or from the one at which a later play takes over.
    So distinct artists are a running sum, and no event is copied to the snapshots that see it.
    """
    e = events.where("userId IS NOT NULL AND ts IS NOT NULL").distinct()
    e = e.select(F.col("userId").alias("user_id"), "ts", "page", "level", "artist", F.floor((F.col("ts") - _MONDAY_MS) / _WEEK_MS).alias("week"))
    e = stored(e, "listener_events")
    last_week = e.agg(F.max("week")).first()[0]
    days = e.groupBy("user_id", "week", utc_day("ts")).agg(
        F.count_if(F.col("page") == "NextSong").alias("plays"), F.max(F.struct("ts", F.col("level") == "paid", "level")).alias("latest")
    )
    weeks = days.groupBy("user_id", "week").agg(F.sum("plays").alias("plays"), F.count(F.lit(1)).alias("days"), F.max("latest").alias("latest"))

    played = e.where("page = 'NextSong' AND artist IS NOT NULL").select("user_id", "artist", "week").distinct()
    again = F.lead("week").over(Window.partitionBy("user_id", "artist").orderBy("week"))
    spans = played.select("user_id", (F.col("week") + 1).alias("from"), F.least(F.col("week") + 5, again + 1).alias("to"))
    changes = F.inline(F.expr("array(struct(from AS week, 1 AS change), struct(to AS week, -1 AS change))"))
    artists = spans.select("user_id", changes).groupBy("user_id", "week").agg(F.sum("change").alias("change"))

    # One row per listener and week; the row of a week stands for the Monday it begins with.
    first = weeks.groupBy("user_id").agg(F.min("week").alias("first"))
    snapshots = first.select("user_id", F.explode(F.sequence(F.col("first"), F.lit(last_week))).alias("week"))
    line = snapshots.join(weeks, ["user_id", "week"], "left").join(artists, ["user_id", "week"], "left")
    own = Window.partitionBy("user_id").orderBy("week")

    def total(column: str, weeks_before: int) -> Column:
        return F.coalesce(F.sum(column).over(own.rowsBetween(-weeks_before, -1)), F.lit(0))

    line = line.select(
        "user_id", "week", total("plays", 1).alias("plays_7d"), total("plays", 4).alias("plays_28d"),
        F.coalesce(F.sum("change").over(own.rowsBetween(Window.unboundedPreceding, 0)), F.lit(0)).alias("artists_28d"),
        total("days", 4).alias("active_days_28d"), F.last("latest", ignorenulls=True).over(own.rowsBetween(Window.unboundedPreceding, -1)).alias("latest"),
    )
    monday = F.col("week") * _WEEK_MS + _MONDAY_MS
    return line.where("latest IS NOT NULL").select(
        utc_day(monday).alias("snapshot_day"), "user_id", "plays_7d", "plays_28d", "artists_28d", "active_days_28d",
        F.floor((monday - F.col("latest.ts")) / _DAY_MS).alias("days_since_last_event"), "latest.level",
    )


WEEKLY_LISTENER_FEATURES_SQL = """
WITH e AS (SELECT DISTINCT * FROM play_log WHERE userId IS NOT NULL),
m AS (
  SELECT t FROM (SELECT unnest(range(345600000, (SELECT max(ts) FROM e) + 1, 604800000)) AS t) WHERE t > (SELECT min(ts) FROM e)
)
SELECT epoch_ms(t)::DATE AS snapshot_day, userId AS user_id,
       count(*) FILTER (page = 'NextSong' AND ts >= t - 604800000) AS plays_7d,
       count(*) FILTER (page = 'NextSong' AND ts >= t - 2419200000) AS plays_28d,
       count(DISTINCT artist) FILTER (page = 'NextSong' AND ts >= t - 2419200000) AS artists_28d,
       count(DISTINCT ts // 86400000) FILTER (ts >= t - 2419200000) AS active_days_28d,
       (t - max(ts)) // 86400000 AS days_since_last_event,
       arg_max(level, (ts, level = 'paid')) AS level
FROM m JOIN e ON ts < t GROUP BY t, userId
"""
