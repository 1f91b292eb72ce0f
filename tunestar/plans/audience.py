"""Reports on the audience: payout shares, upgrade stages by platform, and usage with all subtotals."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunestar.functions.expressions import platform_of
from tunestar.plans.activity import FUNNEL_STAGES
from tunestar.session import stored

CUBE_DIMENSIONS = ("month", "weekday", "hour", "level", "location")


def _month(time: str) -> Column:
    return F.to_date(F.date_trunc("month", time))


def artist_payout_shares(fact: DataFrame) -> DataFrame:
    """Each artist's share of a month's paid listening, weighed by plays and by listeners.

    ``pool_share`` divides one pool by plays.  ``listener_share`` gives every listener the same weight,
    divided among the artists that the listener played, so heavy listeners don't decide for the others.
    """
    paid = fact.where((F.col("level") == "paid") & F.col("artist_id").isNotNull())
    # One row for each listener and artist of a month: all that follows is far smaller than the fact.
    heard = paid.groupBy(_month("start_time").alias("month"), "user_id", "artist_id").agg(F.count("*").alias("n"))
    heard = stored(heard, "monthly-artists")
    listeners = heard.groupBy("month", "user_id").agg(F.sum("n").alias("own"))
    months = listeners.groupBy("month").agg(F.sum("own").alias("all_plays"), F.count("*").alias("all_listeners"))
    artists = heard.join(listeners, ["month", "user_id"]).groupBy("month", "artist_id").agg(
        F.sum("n").alias("plays"), F.count("*").alias("listeners"), F.sum(F.col("n") / F.col("own")).alias("weight")
    )
    return artists.join(months, "month").select(
        "month", "artist_id", "plays", "listeners",
        (F.col("plays") / F.col("all_plays")).alias("pool_share"),
        (F.col("weight") / F.col("all_listeners")).alias("listener_share"),
    )


ARTIST_PAYOUT_SHARES_SQL = """
WITH f AS (SELECT CAST(date_trunc('month', make_timestamp((p.ts // 1000) * 1000000)) AS DATE) AS month, p.userId AS u, c.artist_id AS a
           FROM play_log p JOIN song_catalog c ON c.title = p.song AND c.artist_name = p.artist AND c.duration = p.length
           WHERE p.page = 'NextSong' AND p.userId IS NOT NULL AND p.level = 'paid' AND c.artist_id IS NOT NULL),
own AS (SELECT month, u, COUNT(*) AS n FROM f GROUP BY ALL),
share AS (SELECT f.month, f.a, f.u, COUNT(*) / any_value(own.n) AS s FROM f JOIN own USING (month, u) GROUP BY ALL)
SELECT f.month, f.a, COUNT(*), COUNT(DISTINCT f.u),
       COUNT(*) / (SELECT SUM(n) FROM own WHERE own.month = f.month),
       (SELECT SUM(s) FROM share WHERE share.month = f.month AND share.a = f.a) / (SELECT COUNT(*) FROM own WHERE own.month = f.month)
FROM f GROUP BY f.month, f.a
"""


def _reached(events: DataFrame, keys: list[str], out: str) -> DataFrame:
    """Per platform, an array with the number of keys that reach each stage of the upgrade funnel."""
    later = [
        F.col("page") == "Upgrade",
        F.col("page") == "Submit Upgrade",
        (F.col("page") == "NextSong") & (F.col("level") == "paid"),
    ]
    stage = events.groupBy(*keys).agg(F.min(F.when(F.col("level") == "free", F.col("ts"))).alias("since"))
    counts = [stage.groupBy("platform").agg(F.count("since").alias("n0"))]
    for i, met in enumerate(later, 1):
        # Few keys get past the first stages, so each join is smaller than the one before.
        before = stage.where("since is not null")
        hits = events.where(met).join(before, keys).where(F.col("ts") > F.col("since"))
        stage = stored(hits.groupBy(*keys).agg(F.min("ts").alias("since")), "funnel-stage")
        counts.append(stage.groupBy("platform").agg(F.count("*").alias(f"n{i}")))
    joined = reduce(lambda a, b: a.join(b, "platform", "left"), counts)
    return joined.select("platform", F.array(*[F.coalesce(f"n{i}", F.lit(0).cast("long")) for i in range(len(counts))]).alias(out))


def session_funnel_by_platform(events: DataFrame) -> DataFrame:
    """Upgrade stages reached on each client platform, by listeners and within single sessions.

    A stage counts from the first event that meets it after the first that met the stage before.
    """
    known = events.where("userId is not null").select(platform_of("userAgent").alias("platform"), "userId", "sessionId", "ts", "page", "level")
    both = _reached(known, ["platform", "userId"], "listeners").join(_reached(known, ["platform", "userId", "sessionId"], "sessions"), "platform")
    stages = [F.struct(F.lit(name).alias("stage"), F.col("listeners")[i].alias("listeners"), F.col("sessions")[i].alias("sessions")) for i, name in enumerate(FUNNEL_STAGES)]
    return both.select("platform", F.inline(F.array(*stages)))


SESSION_FUNNEL_BY_PLATFORM_SQL = """
WITH e AS (SELECT CASE WHEN userAgent IS NULL THEN 'unknown' WHEN contains(userAgent, 'iPhone') THEN 'iOS'
                       WHEN contains(userAgent, 'Windows NT') THEN 'Windows' WHEN contains(userAgent, 'Macintosh') THEN 'Mac'
                       WHEN contains(userAgent, 'Linux') THEN 'Linux' ELSE 'other' END AS p,
                  userId AS u, sessionId AS s, ts, page, level FROM play_log WHERE userId IS NOT NULL),
k AS (SELECT *, -1 AS g FROM e UNION ALL SELECT *, s AS g FROM e),
w AS (SELECT *, s = g AS one FROM k),
a AS (SELECT p, u, g, MIN(ts) AS t FROM w WHERE level = 'free' GROUP BY ALL),
b AS (SELECT p, u, g, MIN(ts) AS t FROM w JOIN a USING (p, u, g) WHERE page = 'Upgrade' AND w.ts > a.t GROUP BY ALL),
c AS (SELECT p, u, g, MIN(ts) AS t FROM w JOIN b USING (p, u, g) WHERE page = 'Submit Upgrade' AND w.ts > b.t GROUP BY ALL),
d AS (SELECT p, u, g, MIN(ts) AS t FROM w JOIN c USING (p, u, g) WHERE page = 'NextSong' AND level = 'paid' AND w.ts > c.t GROUP BY ALL),
r AS (SELECT 'free_event' AS stage, p, g FROM a UNION ALL SELECT 'upgrade_page', p, g FROM b
      UNION ALL SELECT 'submitted', p, g FROM c UNION ALL SELECT 'paid_play', p, g FROM d)
SELECT x.p, y.stage, COUNT(*) FILTER (r.g = -1), COUNT(*) FILTER (r.g <> -1)
FROM (SELECT DISTINCT p FROM e) x CROSS JOIN (VALUES ('free_event'), ('upgrade_page'), ('submitted'), ('paid_play')) y(stage)
LEFT JOIN r ON r.p = x.p AND r.stage = y.stage GROUP BY ALL
"""


def usage_cube(fact: DataFrame) -> DataFrame:
    """Plays and listeners for every combination of month, weekday, hour, tier and location, with all subtotals.

    ``split_by`` names the dimensions of a row; the others are NULL in it.
    """
    time = F.col("start_time")
    dims = [_month("start_time").alias("month"), (F.dayofweek(time) - 1).alias("weekday"), F.hour(time).alias("hour"), "level", "location"]
    # The cube repeats its input for each of the 32 subsets, so it gets one row per listener, not one per play.
    cells = fact.groupBy(*dims, "user_id").agg(F.count("*").alias("n"))
    cube = cells.cube(*CUBE_DIMENSIONS).agg(
        F.grouping_id().alias("left_out"), F.sum("n").alias("plays"), F.count_distinct("user_id").alias("listeners")
    )
    last = len(CUBE_DIMENSIONS) - 1
    names = [F.when(F.getbit("left_out", F.lit(last - i)) == 0, name) for i, name in enumerate(CUBE_DIMENSIONS)]
    return cube.select(F.concat_ws(",", *names).alias("split_by"), *CUBE_DIMENSIONS, "plays", "listeners")


USAGE_CUBE_SQL = """
WITH t AS (SELECT make_timestamp((p.ts // 1000) * 1000000) AS s, p.userId AS u, p.level, p.location
           FROM play_log p LEFT JOIN song_catalog c ON c.title = p.song AND c.artist_name = p.artist AND c.duration = p.length
           WHERE p.page = 'NextSong' AND p.userId IS NOT NULL),
f AS (SELECT CAST(date_trunc('month', s) AS DATE) AS month, CAST(dayofweek(s) AS INT) AS weekday, CAST(hour(s) AS INT) AS hour, level, location, u FROM t)
SELECT concat_ws(',', CASE WHEN GROUPING(month) = 0 THEN 'month' END, CASE WHEN GROUPING(weekday) = 0 THEN 'weekday' END,
                 CASE WHEN GROUPING(hour) = 0 THEN 'hour' END, CASE WHEN GROUPING(level) = 0 THEN 'level' END,
                 CASE WHEN GROUPING(location) = 0 THEN 'location' END),
       month, weekday, hour, level, location, COUNT(*), COUNT(DISTINCT u)
FROM f GROUP BY CUBE (month, weekday, hour, level, location)
"""
