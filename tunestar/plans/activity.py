"""Listener activity: daily and monthly actives, sessions, retention, churn and funnels.

All inputs are staged events (the play_log shape).  Per-listener and
per-session orderings go through :mod:`tunestar.operators.sequences`, so a
listener with a large share of all events is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tunestar.functions.expressions import file_day, is_play, ms_timestamp, platform_of, utc_day, week_monday
from tunestar.operators.sequences import forward_fill, with_neighbour
from tunestar.operators.star import plays
from tunestar.session import checkpoint_root

SESSION_GAP_MS = 30 * 60 * 1000


def daily_active_users(events: DataFrame) -> DataFrame:
    """Per UTC day with plays: distinct listeners, distinct paid listeners and plays."""
    return plays(events).groupBy(utc_day("ts").alias("day")).agg(
        F.count_distinct("userId").alias("active_users"),
        F.count_distinct(F.when(F.col("level") == "paid", F.col("userId"))).alias("paid_users"),
        F.count(F.lit(1)).alias("plays"),
    )


DAILY_ACTIVE_USERS_SQL = """
SELECT CAST(make_timestamp(ts * 1000) AS DATE) AS day, COUNT(DISTINCT userId) AS active_users,
       COUNT(DISTINCT userId) FILTER (WHERE level = 'paid') AS paid_users, COUNT(*) AS plays
FROM play_log WHERE page = 'NextSong' AND userId IS NOT NULL GROUP BY 1
"""


def monthly_active_users(events: DataFrame) -> DataFrame:
    """Per UTC calendar month with plays: actives, paid listeners, free-only listeners and plays."""
    g = plays(events).groupBy(F.trunc(utc_day("ts"), "month").alias("month")).agg(
        F.count_distinct("userId").alias("active_users"),
        F.count_distinct(F.when(F.col("level") == "paid", F.col("userId"))).alias("paid_users"),
        F.count(F.lit(1)).alias("plays"),
    )
    return g.select(
        "month", "active_users", "paid_users",
        (F.col("active_users") - F.col("paid_users")).alias("free_only_users"), "plays",
    )


MONTHLY_ACTIVE_USERS_SQL = """
SELECT CAST(date_trunc('month', make_timestamp(ts * 1000)) AS DATE) AS month,
       COUNT(DISTINCT userId) AS active_users,
       COUNT(DISTINCT userId) FILTER (WHERE level = 'paid') AS paid_users,
       COUNT(DISTINCT userId) - COUNT(DISTINCT userId) FILTER (WHERE level = 'paid') AS free_only_users,
       COUNT(*) AS plays
FROM play_log WHERE page = 'NextSong' AND userId IS NOT NULL GROUP BY 1
"""


def listening_time_per_user(events: DataFrame) -> DataFrame:
    """Per listener: plays, seconds listened, distinct (song, artist) pairs, first and last play."""
    pair = F.when(F.col("song").isNotNull() & F.col("artist").isNotNull(), F.struct("song", "artist"))
    return plays(events).groupBy(F.col("userId").alias("user_id")).agg(
        F.count(F.lit(1)).alias("plays"),
        F.sum("length").alias("listening_seconds"),
        F.count_distinct(pair).alias("distinct_songs"),
        ms_timestamp(F.min("ts")).alias("first_play"),
        ms_timestamp(F.max("ts")).alias("last_play"),
    )


LISTENING_TIME_PER_USER_SQL = """
SELECT userId AS user_id, COUNT(*) AS plays, SUM(length) AS listening_seconds,
       COUNT(DISTINCT (song, artist)) FILTER (WHERE song IS NOT NULL AND artist IS NOT NULL) AS distinct_songs,
       make_timestamp(MIN(ts) * 1000) AS first_play, make_timestamp(MAX(ts) * 1000) AS last_play
FROM play_log WHERE page = 'NextSong' AND userId IS NOT NULL GROUP BY userId
"""


def user_agent_platforms(events: DataFrame) -> DataFrame:
    """Listeners and plays per client platform read from the user agent."""
    return plays(events).groupBy(platform_of("userAgent").alias("platform")).agg(
        F.count_distinct("userId").alias("listeners"), F.count(F.lit(1)).alias("plays")
    )


USER_AGENT_PLATFORMS_SQL = """
SELECT CASE WHEN userAgent IS NULL THEN 'unknown' WHEN contains(userAgent, 'iPhone') THEN 'iOS'
            WHEN contains(userAgent, 'Windows NT') THEN 'Windows' WHEN contains(userAgent, 'Macintosh') THEN 'Mac'
            WHEN contains(userAgent, 'Linux') THEN 'Linux' ELSE 'other' END AS platform,
       COUNT(DISTINCT userId) AS listeners, COUNT(*) AS plays
FROM play_log WHERE page = 'NextSong' AND userId IS NOT NULL GROUP BY 1
"""


def error_rate_by_hour(events: DataFrame) -> DataFrame:
    """Per UTC hour bucket: requests, not-found responses and their share."""
    g = events.groupBy(F.date_trunc("hour", ms_timestamp("ts")).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(F.col("status") == 404).alias("errors")
    )
    return g.select("hour_start", "requests", "errors", (F.col("errors") / F.col("requests")).alias("error_rate"))


ERROR_RATE_BY_HOUR_SQL = """
SELECT date_trunc('hour', make_timestamp(ts * 1000)) AS hour_start, COUNT(*) AS requests,
       COUNT(*) FILTER (WHERE status = 404) AS errors,
       (COUNT(*) FILTER (WHERE status = 404)) / COUNT(*) AS error_rate
FROM play_log GROUP BY 1
"""


def location_trends(events: DataFrame) -> DataFrame:
    """Weekly plays, listeners and share of the week's plays per listener location."""
    p = plays(events).where(F.col("location").isNotNull())
    g = p.groupBy("location", week_monday(ms_timestamp("ts")).alias("week_start")).agg(
        F.count(F.lit(1)).alias("plays"), F.count_distinct("userId").alias("listeners")
    )
    week_total = F.sum("plays").over(Window.partitionBy("week_start"))
    return g.select("location", "week_start", "plays", "listeners", (F.col("plays") / week_total).alias("share"))


LOCATION_TRENDS_SQL = """
WITH g AS (
    SELECT location, CAST(date_trunc('week', make_timestamp(ts * 1000)) AS DATE) AS week_start,
           COUNT(*) AS plays, COUNT(DISTINCT userId) AS listeners
    FROM play_log WHERE page = 'NextSong' AND userId IS NOT NULL AND location IS NOT NULL GROUP BY 1, 2
)
SELECT location, week_start, plays, listeners, plays / SUM(plays) OVER (PARTITION BY week_start) AS share FROM g
"""


def new_listener_daily(events: DataFrame) -> DataFrame:
    """Per UTC day: first-time listeners, returning listeners and first-timers who registered that day."""
    p = plays(events)
    first = p.groupBy("userId").agg(utc_day(F.min("ts")).alias("first_day"))
    registered = events.where(F.col("userId").isNotNull()).groupBy("userId").agg(
        utc_day(F.min("registration")).alias("reg_day")
    )
    daily = p.select(utc_day("ts").alias("day"), "userId").distinct()
    joined = daily.join(first, "userId").join(registered, "userId", "left")
    new = F.col("first_day") == F.col("day")
    return joined.groupBy("day").agg(
        F.count_if(new).alias("new_listeners"),
        F.count_if(~new).alias("returning_listeners"),
        F.count_if(new & (F.col("reg_day") == F.col("day"))).alias("registered_same_day"),
    )


NEW_LISTENER_DAILY_SQL = """
WITH p AS (SELECT * FROM play_log WHERE page = 'NextSong' AND userId IS NOT NULL),
first AS (SELECT userId, CAST(make_timestamp(MIN(ts) * 1000) AS DATE) AS first_day FROM p GROUP BY userId),
reg AS (SELECT userId, CAST(make_timestamp(MIN(registration) * 1000) AS DATE) AS reg_day
        FROM play_log WHERE userId IS NOT NULL GROUP BY userId),
daily AS (SELECT DISTINCT CAST(make_timestamp(ts * 1000) AS DATE) AS day, userId FROM p)
SELECT d.day, COUNT(*) FILTER (WHERE f.first_day = d.day) AS new_listeners,
       COUNT(*) FILTER (WHERE f.first_day <> d.day) AS returning_listeners,
       COUNT(*) FILTER (WHERE f.first_day = d.day AND r.reg_day = d.day) AS registered_same_day
FROM daily d JOIN first f USING (userId) LEFT JOIN reg r USING (userId) GROUP BY d.day
"""


def retention_cohorts(events: DataFrame) -> DataFrame:
    """Weekly retention of each first-play cohort (weeks start on Monday, UTC)."""
    p = plays(events)
    weeks = p.select("userId", week_monday(ms_timestamp("ts")).alias("week")).distinct()
    cohort = weeks.groupBy("userId").agg(F.min("week").alias("cohort_week"))
    sizes = cohort.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = weeks.join(cohort, "userId").groupBy(
        "cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_offset")
    ).agg(F.count(F.lit(1)).alias("active_users"))
    return active.join(sizes, "cohort_week").select(
        "cohort_week", "week_offset", "cohort_size", "active_users",
        (F.col("active_users") / F.col("cohort_size")).alias("retention"),
    )


RETENTION_COHORTS_SQL = """
WITH w AS (SELECT DISTINCT userId, CAST(date_trunc('week', make_timestamp(ts * 1000)) AS DATE) AS week
           FROM play_log WHERE page = 'NextSong' AND userId IS NOT NULL),
c AS (SELECT userId, MIN(week) AS cohort_week FROM w GROUP BY userId),
s AS (SELECT cohort_week, COUNT(*) AS cohort_size FROM c GROUP BY cohort_week)
SELECT c.cohort_week, CAST((w.week - c.cohort_week) / 7 AS INTEGER) AS week_offset, s.cohort_size,
       COUNT(*) AS active_users, COUNT(*) / s.cohort_size AS retention
FROM w JOIN c USING (userId) JOIN s USING (cohort_week) GROUP BY 1, 2, 3
"""


def churned_users(events: DataFrame) -> DataFrame:
    """Listeners who cancelled: when, their tier then, and their activity before it."""
    cancels = events.where((F.col("page") == "Cancellation Confirmation") & F.col("userId").isNotNull())
    # Earliest cancellation; among events at that instant a 'paid' level wins.
    first = cancels.groupBy("userId").agg(
        F.min(F.struct("ts", F.when(F.col("level") == "paid", 0).otherwise(1).alias("r"), "level")).alias("c")
    ).select("userId", F.col("c.ts").alias("cancel_ts"), F.col("c.level").alias("level"))
    before = events.join(first.select("userId", "cancel_ts"), "userId").where(F.col("ts") < F.col("cancel_ts"))
    activity = before.groupBy("userId").agg(
        F.count_if(F.col("page") == "NextSong").alias("plays_before"),
        F.count_distinct(utc_day("ts")).alias("active_days_before"),
    )
    return first.join(activity, "userId", "left").select(
        F.col("userId").alias("user_id"),
        ms_timestamp("cancel_ts").alias("cancel_time"),
        "level",
        F.coalesce("plays_before", F.lit(0)).alias("plays_before"),
        F.coalesce("active_days_before", F.lit(0)).alias("active_days_before"),
    )


CHURNED_USERS_SQL = """
WITH c AS (
    SELECT userId, MIN(ts) AS cancel_ts FROM play_log
    WHERE page = 'Cancellation Confirmation' AND userId IS NOT NULL GROUP BY userId
), lv AS (
    SELECT c.userId, CASE WHEN bool_or(e.level = 'paid') THEN 'paid' ELSE MIN(e.level) END AS level
    FROM c JOIN play_log e ON e.userId = c.userId AND e.ts = c.cancel_ts AND e.page = 'Cancellation Confirmation'
    GROUP BY c.userId
), a AS (
    SELECT c.userId, COUNT(*) FILTER (WHERE e.page = 'NextSong') AS plays_before,
           COUNT(DISTINCT CAST(make_timestamp(e.ts * 1000) AS DATE)) AS active_days_before
    FROM c JOIN play_log e ON e.userId = c.userId AND e.ts < c.cancel_ts GROUP BY c.userId
)
SELECT c.userId AS user_id, make_timestamp(c.cancel_ts * 1000) AS cancel_time, lv.level,
       COALESCE(a.plays_before, 0) AS plays_before, COALESCE(a.active_days_before, 0) AS active_days_before
FROM c JOIN lv USING (userId) LEFT JOIN a USING (userId)
"""

FUNNEL_STAGES = ("free_event", "upgrade_page", "submitted", "paid_play")


def upgrade_funnel(events: DataFrame) -> DataFrame:
    """Listeners reaching each stage: free event, later Upgrade page, later submit, later paid play."""
    e = events.where(F.col("userId").isNotNull()).select("userId", "ts", "page", "level")
    free = e.groupBy("userId").agg(F.min(F.when(F.col("level") == "free", F.col("ts"))).alias("t1")).where(
        F.col("t1").isNotNull()
    )

    def next_stage(prev: DataFrame, prev_col: str, cond, out: str) -> DataFrame:
        hits = e.where(cond).join(prev, "userId").where(F.col("ts") > F.col(prev_col))
        return hits.groupBy("userId").agg(F.min("ts").alias(out))

    upgrade = next_stage(free, "t1", F.col("page") == "Upgrade", "t2")
    submit = next_stage(upgrade, "t2", F.col("page") == "Submit Upgrade", "t3")
    paid = next_stage(submit, "t3", (F.col("page") == "NextSong") & (F.col("level") == "paid"), "t4")
    counts = [
        free.select(F.lit(FUNNEL_STAGES[0]).alias("stage"), F.lit(0).alias("o"), "userId"),
        upgrade.select(F.lit(FUNNEL_STAGES[1]), F.lit(1), "userId"),
        submit.select(F.lit(FUNNEL_STAGES[2]), F.lit(2), "userId"),
        paid.select(F.lit(FUNNEL_STAGES[3]), F.lit(3), "userId"),
    ]
    reached = counts[0].unionAll(counts[1]).unionAll(counts[2]).unionAll(counts[3])
    stages = reached.sparkSession.createDataFrame([(s, i) for i, s in enumerate(FUNNEL_STAGES)], "stage string, o int")
    g = reached.groupBy("stage").agg(F.count(F.lit(1)).alias("listeners"))
    return stages.join(g, "stage", "left").select(
        "stage", F.coalesce("listeners", F.lit(0)).cast("long").alias("listeners")
    )


UPGRADE_FUNNEL_SQL = """
WITH e AS (SELECT userId, ts, page, level FROM play_log WHERE userId IS NOT NULL),
s1 AS (SELECT userId, MIN(ts) AS t FROM e WHERE level = 'free' GROUP BY userId),
s2 AS (SELECT e.userId, MIN(e.ts) AS t FROM e JOIN s1 USING (userId) WHERE e.page = 'Upgrade' AND e.ts > s1.t GROUP BY e.userId),
s3 AS (SELECT e.userId, MIN(e.ts) AS t FROM e JOIN s2 USING (userId) WHERE e.page = 'Submit Upgrade' AND e.ts > s2.t GROUP BY e.userId),
s4 AS (SELECT e.userId, MIN(e.ts) AS t FROM e JOIN s3 USING (userId) WHERE e.page = 'NextSong' AND e.level = 'paid' AND e.ts > s3.t GROUP BY e.userId)
SELECT 'free_event' AS stage, (SELECT COUNT(*) FROM s1) AS listeners
UNION ALL SELECT 'upgrade_page', (SELECT COUNT(*) FROM s2)
UNION ALL SELECT 'submitted', (SELECT COUNT(*) FROM s3)
UNION ALL SELECT 'paid_play', (SELECT COUNT(*) FROM s4)
"""


def late_event_report(events: DataFrame) -> DataFrame:
    """Log files holding events from days before the file's own date."""
    d = events.select("src_file", file_day("src_file").alias("file_day"), utc_day("ts").alias("day"))
    late = F.col("day") < F.col("file_day")
    g = d.groupBy("src_file", "file_day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(late).alias("late_rows"),
        F.max(F.when(late, F.datediff("file_day", "day"))).cast("int").alias("max_days_late"),
    )
    return g.where(F.col("late_rows") > 0)


LATE_EVENT_REPORT_SQL = r"""
WITH d AS (
    SELECT src_file, CAST(regexp_extract(src_file, '(\d{4}-\d{2}-\d{2})[^/]*$', 1) AS DATE) AS file_day,
           CAST(make_timestamp(ts * 1000) AS DATE) AS day FROM play_log
)
SELECT src_file, file_day, COUNT(*) AS rows, COUNT(*) FILTER (WHERE day < file_day) AS late_rows,
       CAST(MAX(file_day - day) FILTER (WHERE day < file_day) AS INTEGER) AS max_days_late
FROM d GROUP BY src_file, file_day HAVING COUNT(*) FILTER (WHERE day < file_day) > 0
"""


# -- sessions and ordered histories -------------------------------------------

def _reused(df: DataFrame) -> DataFrame:
    """Checkpoint an input that the ordered steps below read several times.

    Each chunked window reads its input twice (rows and chunk summaries), and
    the steps nest, so without this the de-duplication shuffle would run once
    per read.  The checkpoint goes to the session's reliable checkpoint folder,
    which also cuts the lineage a lost executor would have to replay.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def session_summary(events: DataFrame) -> DataFrame:
    """One row per logged sessionId over de-duplicated events."""
    e = events.distinct()
    play = F.col("page") == "NextSong"
    pair = F.when(play & F.col("song").isNotNull() & F.col("artist").isNotNull(), F.struct("song", "artist"))
    g = e.groupBy(F.col("sessionId").alias("session_id")).agg(
        F.max("userId").alias("user_id"),
        F.min("ts").alias("_lo"),
        F.max("ts").alias("_hi"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(play).alias("plays"),
        F.count_distinct(pair).alias("distinct_songs"),
    )
    return g.select(
        "session_id", "user_id", ms_timestamp("_lo").alias("start_time"), ms_timestamp("_hi").alias("end_time"),
        ((F.col("_hi") - F.col("_lo")) / 1000.0).alias("duration_seconds"), "events", "plays", "distinct_songs",
    )


SESSION_SUMMARY_SQL = """
WITH e AS (SELECT DISTINCT * FROM play_log)
SELECT sessionId AS session_id, MAX(userId) AS user_id, make_timestamp(MIN(ts) * 1000) AS start_time,
       make_timestamp(MAX(ts) * 1000) AS end_time, (MAX(ts) - MIN(ts)) / 1000.0 AS duration_seconds,
       COUNT(*) AS events, COUNT(*) FILTER (WHERE page = 'NextSong') AS plays,
       COUNT(DISTINCT (song, artist)) FILTER (WHERE page = 'NextSong' AND song IS NOT NULL AND artist IS NOT NULL) AS distinct_songs
FROM e GROUP BY sessionId
"""


def sessionize_by_inactivity(events: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Sessions re-derived per listener: a gap of more than ``gap_ms`` starts a new one."""
    e = _reused(events.where(F.col("userId").isNotNull()).distinct().select("userId", "ts", "page"))
    e = with_neighbour(e, ["userId"], ["ts"], ["ts"], "ts", "previous")
    starts = e.withColumn(
        "_start",
        F.when(F.col("previous_ts").isNull() | ((F.col("ts") - F.col("previous_ts")) > gap_ms), F.col("ts")),
    )
    filled = forward_fill(starts, ["userId"], ["ts"], "_start", "ts", "session_start_ms")
    g = filled.groupBy("userId", "session_start_ms").agg(
        F.max("ts").alias("_end"), F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("page") == "NextSong").alias("plays"),
    )
    return g.select(
        F.col("userId").alias("user_id"), ms_timestamp("session_start_ms").alias("session_start"),
        ms_timestamp("_end").alias("session_end"), "events", "plays",
    )


SESSIONIZE_BY_INACTIVITY_SQL = """
WITH e AS (SELECT DISTINCT * FROM play_log WHERE userId IS NOT NULL),
g AS (SELECT *, CASE WHEN lag(ts) OVER (PARTITION BY userId ORDER BY ts) IS NULL
                      OR ts - lag(ts) OVER (PARTITION BY userId ORDER BY ts) > 1800000 THEN 1 ELSE 0 END AS s FROM e),
n AS (SELECT *, SUM(s) OVER (PARTITION BY userId ORDER BY ts ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT userId AS user_id, make_timestamp(MIN(ts) * 1000) AS session_start, make_timestamp(MAX(ts) * 1000) AS session_end,
       COUNT(*) AS events, COUNT(*) FILTER (WHERE page = 'NextSong') AS plays
FROM n GROUP BY userId, sid
"""


def user_level_history(events: DataFrame) -> DataFrame:
    """Runs of unchanged subscription level per listener, with validity intervals."""
    p = _reused(plays(events).select("userId", "ts", "level"))
    order = ["ts", "level"]
    p = with_neighbour(p, ["userId"], order, ["level"], "ts", "previous")
    changed = F.col("previous_level").isNull() | (F.col("previous_level") != F.col("level"))
    p = p.withColumn("_run", F.when(changed, F.struct(F.col("ts").alias("t"), F.col("level").alias("l"))))
    filled = forward_fill(p, ["userId"], order, "_run", "ts", "run")
    runs = filled.groupBy("userId", F.col("run.t").alias("from_ms"), F.col("run.l").alias("level")).agg(
        F.count(F.lit(1)).alias("plays")
    )
    runs = with_neighbour(runs, ["userId"], ["from_ms", "level"], ["from_ms"], "from_ms", "next")
    return runs.select(
        F.col("userId").alias("user_id"), "level", ms_timestamp("from_ms").alias("valid_from"),
        ms_timestamp("next_from_ms").alias("valid_to"), "plays",
    )


USER_LEVEL_HISTORY_SQL = """
WITH p AS (SELECT userId, ts, level FROM play_log WHERE page = 'NextSong' AND userId IS NOT NULL),
o AS (SELECT *, row_number() OVER (PARTITION BY userId ORDER BY ts, level) AS rn FROM p),
c AS (SELECT *, CASE WHEN lag(level) OVER (PARTITION BY userId ORDER BY rn) IS DISTINCT FROM level THEN 1 ELSE 0 END AS ch FROM o),
r AS (SELECT *, SUM(ch) OVER (PARTITION BY userId ORDER BY rn ROWS UNBOUNDED PRECEDING) AS run FROM c),
g AS (SELECT userId, run, MIN(level) AS level, MIN(ts) AS from_ms, COUNT(*) AS plays FROM r GROUP BY userId, run)
SELECT userId AS user_id, level, make_timestamp(from_ms * 1000) AS valid_from,
       make_timestamp(lead(from_ms) OVER (PARTITION BY userId ORDER BY run) * 1000) AS valid_to, plays
FROM g
"""


def skip_rate_by_song(events: DataFrame, min_judged: int = 20) -> DataFrame:
    """Share of plays whose session's next event came before half the song's length.

    The next event is the session's next strictly later (ts, itemInSession)
    position, so rows logged at the same position share their next event.
    """
    e = _reused(events.distinct().select("sessionId", "ts", "itemInSession", "page", "userId", "length", "song", "artist"))
    positions = e.select("sessionId", "ts", "itemInSession").distinct()
    nxt = with_neighbour(positions, ["sessionId"], ["ts", "itemInSession"], ["ts"], "ts", "next")
    e = e.join(nxt, ["sessionId", "ts", "itemInSession"])
    judged = e.where(is_play() & F.col("length").isNotNull() & F.col("next_ts").isNotNull())
    skipped = (F.col("next_ts") - F.col("ts")) < (F.col("length") * 500)
    g = judged.groupBy("song", "artist").agg(
        F.count(F.lit(1)).alias("judged_plays"), F.count_if(skipped).alias("skips")
    )
    return g.where(F.col("judged_plays") >= min_judged).select(
        "song", "artist", "judged_plays", "skips", (F.col("skips") / F.col("judged_plays")).alias("skip_rate")
    )


SKIP_RATE_BY_SONG_SQL = """
WITH e AS (SELECT DISTINCT * FROM play_log),
p AS (SELECT DISTINCT sessionId, ts, itemInSession FROM e),
q AS (SELECT *, lead(ts) OVER (PARTITION BY sessionId ORDER BY ts, itemInSession) AS next_ts FROM p),
n AS (SELECT e.*, q.next_ts FROM e JOIN q USING (sessionId, ts, itemInSession))
SELECT song, artist, COUNT(*) AS judged_plays, COUNT(*) FILTER (WHERE next_ts - ts < 500 * length) AS skips,
       (COUNT(*) FILTER (WHERE next_ts - ts < 500 * length)) / COUNT(*) AS skip_rate
FROM n WHERE page = 'NextSong' AND userId IS NOT NULL AND length IS NOT NULL AND next_ts IS NOT NULL
GROUP BY song, artist HAVING COUNT(*) >= 20
"""
