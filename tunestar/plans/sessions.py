"""Questions about what happened within and between listening sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunestar.functions.expressions import utc_day
from tunestar.operators.sequences import HOUR_MS, forward_fill
from tunestar.session import stored

_DAY_MS = 24 * HOUR_MS
FEEDBACK = {"Thumbs Up": "thumbs_up", "Thumbs Down": "thumbs_down", "Add to Playlist": "playlist_adds"}


def peak_concurrent_sessions(events: DataFrame) -> DataFrame:
    """The most sessions open at one moment of each UTC day, and the first such moment.

    A session is open from its first to its last event, both included.  Openings and closings are added up
    within each hour, and each hour starts from the sum of all hours before it, so no task sees more than an hour.
    """
    sessions = events.where("sessionId IS NOT NULL AND ts IS NOT NULL").groupBy("sessionId").agg(F.min("ts").alias("opened"), F.max("ts").alias("closed"))
    sessions = stored(sessions, "sessions")
    first, last = (F.floor(F.col(c) / _DAY_MS) for c in ("opened", "closed"))
    # A day can have its peak at midnight, with the sessions of the day before.
    midnights = sessions.where(last > first).select(F.explode(F.sequence(first + 1, last)).alias("day")).distinct()
    changes = (
        sessions.select(F.col("opened").alias("ts"), F.lit(1).alias("change"))
        .unionByName(sessions.select((F.col("closed") + 1).alias("ts"), F.lit(-1).alias("change")))
        .unionByName(midnights.select((F.col("day") * _DAY_MS).alias("ts"), F.lit(0).alias("change")))
        .groupBy("ts").agg(F.sum("change").alias("change")).withColumn("hour", F.floor(F.col("ts") / HOUR_MS))
    )
    changes = stored(changes, "session_changes")
    before = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each hour in which a session opens or closes.
    carried = changes.groupBy("hour").agg(F.sum("change").alias("change")).select("hour", F.coalesce(F.sum("change").over(before), F.lit(0)).alias("carried"))
    running = F.sum("change").over(Window.partitionBy("hour").orderBy("ts"))
    levels = changes.withColumn("within", running).join(carried, "hour").select("ts", (F.col("carried") + F.col("within")).alias("open"))
    peak = F.max(F.struct("open", (-F.col("ts")).alias("back")))
    days = levels.where("open > 0").groupBy(utc_day("ts").alias("day")).agg(peak.alias("peak"))
    return days.select("day", F.col("peak.open").alias("peak_sessions"), F.timestamp_millis(-F.col("peak.back")).alias("peak_time"))


PEAK_CONCURRENT_SESSIONS_SQL = """
WITH s AS (SELECT sessionId, min(ts) AS a, max(ts) AS b FROM play_log GROUP BY 1),
t AS (
  SELECT DISTINCT a AS t FROM s
  UNION SELECT d * 86400000 FROM (SELECT DISTINCT unnest(range(a // 86400000 + 1, b // 86400000 + 1)) AS d FROM s)
), n AS (SELECT t, count(*) AS open FROM t JOIN s ON t BETWEEN a AND b GROUP BY t)
SELECT epoch_ms(t)::DATE AS day, open AS peak_sessions, epoch_ms(t) AS peak_time FROM n
QUALIFY row_number() OVER (PARTITION BY epoch_ms(t)::DATE ORDER BY open DESC, t) = 1
"""


def song_feedback(events: DataFrame) -> DataFrame:
    """Plays, thumbs and playlist additions of each song, by the text that the players sent.

    Feedback goes to the last play before it in its session, by time and then item number; if several
    plays share that place, to each of their songs.  Feedback before any play is left out.  A
    session is cut into hours that hand on their last play, so a huge session is shared among tasks.
    """
    e = events.distinct().where(F.col("userId").isNotNull() & F.col("page").isin("NextSong", *FEEDBACK))
    e = stored(e.select("sessionId", "ts", "itemInSession", "page", "song", "artist"), "feedback")
    place = ["sessionId", "ts", "itemInSession"]
    is_play = F.col("page") == "NextSong"
    songs = e.where(is_play).groupBy("song", "artist").agg(F.count(F.lit(1)).alias("plays"))
    given = [F.count_if(F.col("page") == page).alias(name) for page, name in FEEDBACK.items()]
    places = e.groupBy(*place).agg(F.max(F.when(is_play, F.struct("ts", "itemInSession"))).alias("play"), *given)
    line = forward_fill(places, ["sessionId"], ["ts", "itemInSession"], "play", "ts", "last_play", own=False)
    some = " + ".join(FEEDBACK.values())
    credited = line.where(f"{some} > 0 AND last_play IS NOT NULL").select("sessionId", "last_play.ts", "last_play.itemInSession", *FEEDBACK.values())
    credited = credited.groupBy(*place).agg(*[F.sum(c).alias(c) for c in FEEDBACK.values()])
    playing = e.where(is_play).select(*place, "song", "artist").distinct()
    sums = playing.join(credited, place).groupBy("song", "artist").agg(*[F.sum(c).alias(c) for c in FEEDBACK.values()])
    return songs.where("song IS NOT NULL AND artist IS NOT NULL").join(sums, ["song", "artist"], "left").na.fill(0, list(FEEDBACK.values()))


SONG_FEEDBACK_SQL = """
WITH e AS (SELECT DISTINCT * FROM play_log WHERE userId IS NOT NULL),
p AS (SELECT * FROM e WHERE page = 'NextSong'),
f AS (
  SELECT row_number() OVER () AS id, sessionId, ts, itemInSession, page FROM e
  WHERE page IN ('Thumbs Up', 'Thumbs Down', 'Add to Playlist')
), l AS (
  SELECT f.id, f.page, f.sessionId, max((p.ts, p.itemInSession)) AS place FROM f
  JOIN p ON p.sessionId = f.sessionId AND (p.ts, p.itemInSession) < (f.ts, f.itemInSession) GROUP BY ALL
), c AS (
  SELECT DISTINCT l.id, l.page, p.song, p.artist FROM l JOIN p ON p.sessionId = l.sessionId AND (p.ts, p.itemInSession) = l.place
)
SELECT song, artist, plays, coalesce(thumbs_up, 0) AS thumbs_up, coalesce(thumbs_down, 0) AS thumbs_down, coalesce(playlist_adds, 0) AS playlist_adds
FROM (SELECT song, artist, count(*) AS plays FROM p WHERE song IS NOT NULL AND artist IS NOT NULL GROUP BY ALL)
LEFT JOIN (
  SELECT song, artist, count(*) FILTER (page = 'Thumbs Up') AS thumbs_up, count(*) FILTER (page = 'Thumbs Down') AS thumbs_down,
         count(*) FILTER (page = 'Add to Playlist') AS playlist_adds FROM c GROUP BY ALL
) USING (song, artist)
"""
