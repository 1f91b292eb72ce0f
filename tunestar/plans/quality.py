"""Data-quality checks over staged events, the catalog and the star tables.

Rule counts are computed in one pass: each row carries one flag per rule and
a single aggregation sums them.  Failing rows can be set aside with the names
of the rules they break.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunestar.functions.expressions import file_day, is_play, normalized_text, utc_day
from tunestar.plans.star_sql import STAR_CTES
from tunestar.schemas import PRIMARY_KEYS, REQUIRED_COLUMNS


def _rule_counts(df: DataFrame, rules: dict[str, Column]) -> DataFrame:
    """One row per rule, all listed: rule, failed_rows."""
    sums = df.agg(*[F.count_if(F.coalesce(cond, F.lit(False))).alias(name) for name, cond in rules.items()])
    pairs = ", ".join(f"'{name}', `{name}`" for name in rules)
    return sums.selectExpr(f"stack({len(rules)}, {pairs}) AS (rule, failed_rows)")


def _rule_violations(df: DataFrame, rules: dict[str, Column]) -> DataFrame:
    """Each failing row once per rule it breaks, with the rule's name."""
    names = F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(n)) for n, c in rules.items()])
    return df.select("*", F.explode(F.array_compact(names)).alias("rule"))


def dedupe_event_log(events: DataFrame) -> DataFrame:
    """Exact repeated rows (replayed files) removed; rows differing in any column stay apart."""
    return events.distinct()


DEDUPE_EVENT_LOG_SQL = "SELECT DISTINCT * FROM play_log"


def event_rules(events: DataFrame) -> dict[str, Column]:
    day = utc_day("ts")
    fday = file_day("src_file")
    return {
        "play_without_song": (F.col("page") == "NextSong")
        & (F.col("song").isNull() | F.col("artist").isNull() | F.col("length").isNull()),
        "song_on_non_play": (F.col("page") != "NextSong") & F.col("song").isNotNull(),
        "logged_in_without_user": (F.col("auth") == "Logged In") & F.col("userId").isNull(),
        "bad_level": F.col("level").isNull() | ~F.col("level").isin("free", "paid"),
        "nonpositive_length": F.col("length") <= 0,
        "ts_outside_file_window": (day > fday) | (day < F.date_sub(fday, 7)),
        "empty_location": F.col("location") == "",
    }


def validate_event_log(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rule counts, failing rows with their rule) for the staged event rules."""
    rules = event_rules(events)
    return _rule_counts(events, rules), _rule_violations(events, rules)


def counts_from_violations(violations: DataFrame, rule_names: list[str]) -> DataFrame:
    """Rule counts from a written quarantine, listing rules with no failures at 0."""
    spark = violations.sparkSession
    names = spark.createDataFrame([(n,) for n in rule_names], "rule string")
    g = violations.groupBy("rule").agg(F.count(F.lit(1)).alias("failed_rows"))
    return names.join(g, "rule", "left").select("rule", F.coalesce("failed_rows", F.lit(0)).alias("failed_rows"))


VALIDATE_EVENT_LOG_SQL = r"""
WITH e AS (SELECT *, CAST(make_timestamp(ts * 1000) AS DATE) AS d,
                  CAST(regexp_extract(src_file, '(\d{4}-\d{2}-\d{2})[^/]*$', 1) AS DATE) AS fd FROM play_log)
SELECT * FROM (VALUES
  ('play_without_song', (SELECT COUNT(*) FROM e WHERE page = 'NextSong' AND (song IS NULL OR artist IS NULL OR length IS NULL))),
  ('song_on_non_play', (SELECT COUNT(*) FROM e WHERE page <> 'NextSong' AND song IS NOT NULL)),
  ('logged_in_without_user', (SELECT COUNT(*) FROM e WHERE auth = 'Logged In' AND userId IS NULL)),
  ('bad_level', (SELECT COUNT(*) FROM e WHERE level IS NULL OR level NOT IN ('free', 'paid'))),
  ('nonpositive_length', (SELECT COUNT(*) FROM e WHERE length <= 0)),
  ('ts_outside_file_window', (SELECT COUNT(*) FROM e WHERE d > fd OR d < fd - INTERVAL 7 DAY)),
  ('empty_location', (SELECT COUNT(*) FROM e WHERE location = ''))
) AS t(rule, failed_rows)
"""


def validate_catalog(catalog: DataFrame) -> DataFrame:
    """Per catalog rule, the staged records breaking it (repeats count)."""
    lat, lon = F.col("artist_latitude"), F.col("artist_longitude")
    rules = {
        "bad_song_id": ~F.coalesce(F.col("song_id").rlike(r"^SO[0-9A-F]{16}\z"), F.lit(False)),
        "bad_artist_id": ~F.coalesce(F.col("artist_id").rlike(r"^AR[0-9A-F]{16}\z"), F.lit(False)),
        "nonpositive_duration": F.col("duration") <= 0,
        "bad_year": (F.col("year") != 0) & ((F.col("year") < 1900) | (F.col("year") > 2100)),
        "bad_coordinates": (lat.isNull() != lon.isNull())
        | (lat < -90) | (lat > 90) | (lon < -180) | (lon > 180),
        "blank_title": F.col("title").rlike(r"^\s*$"),
    }
    counts = _rule_counts(catalog, rules)
    copies = catalog.groupBy(*catalog.columns).agg(F.count(F.lit(1)).alias("n")).agg(
        F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("failed_rows")
    )
    return counts.unionByName(copies.select(F.lit("repeated_record").alias("rule"), "failed_rows"))


VALIDATE_CATALOG_SQL = r"""
SELECT * FROM (VALUES
  ('bad_song_id', (SELECT COUNT(*) FROM song_catalog WHERE NOT coalesce(regexp_full_match(song_id, 'SO[0-9A-F]{16}'), false))),
  ('bad_artist_id', (SELECT COUNT(*) FROM song_catalog WHERE NOT coalesce(regexp_full_match(artist_id, 'AR[0-9A-F]{16}'), false))),
  ('nonpositive_duration', (SELECT COUNT(*) FROM song_catalog WHERE duration <= 0)),
  ('bad_year', (SELECT COUNT(*) FROM song_catalog WHERE year <> 0 AND (year < 1900 OR year > 2100))),
  ('bad_coordinates', (SELECT COUNT(*) FROM song_catalog WHERE (artist_latitude IS NULL) <> (artist_longitude IS NULL)
        OR artist_latitude < -90 OR artist_latitude > 90 OR artist_longitude < -180 OR artist_longitude > 180)),
  ('blank_title', (SELECT COUNT(*) FROM song_catalog WHERE regexp_full_match(title, '[ \t\n\x0B\f\r]*'))),
  ('repeated_record', (SELECT COALESCE(SUM(n - 1), 0) FROM (SELECT COUNT(*) AS n FROM song_catalog
        GROUP BY num_songs, artist_id, artist_latitude, artist_longitude, artist_location, artist_name,
                 song_id, title, duration, year, src_file)))
) AS t(rule, failed_rows)
"""


def artist_identity_conflicts(catalog: DataFrame) -> DataFrame:
    """Artist ids recorded under more than one name or location (NULL counts as a location)."""
    g = catalog.where(F.col("artist_id").isNotNull()).groupBy("artist_id").agg(
        F.count_distinct("artist_name").alias("name_count"),
        (F.count_distinct("artist_location") + F.max(F.col("artist_location").isNull().cast("int"))).alias(
            "location_count"
        ),
        F.count(F.lit(1)).alias("records"),
    )
    return g.where((F.col("name_count") > 1) | (F.col("location_count") > 1))


ARTIST_IDENTITY_CONFLICTS_SQL = """
SELECT artist_id, COUNT(DISTINCT artist_name) AS name_count,
       COUNT(DISTINCT artist_location) + MAX(CASE WHEN artist_location IS NULL THEN 1 ELSE 0 END) AS location_count,
       COUNT(*) AS records
FROM song_catalog WHERE artist_id IS NOT NULL GROUP BY artist_id
HAVING COUNT(DISTINCT artist_name) > 1
    OR COUNT(DISTINCT artist_location) + MAX(CASE WHEN artist_location IS NULL THEN 1 ELSE 0 END) > 1
"""


def song_id_conflicts(catalog: DataFrame) -> DataFrame:
    """Song ids whose records disagree in title, artist, year or duration."""
    version = F.struct("title", "artist_id", "year", "duration")
    g = catalog.where(F.col("song_id").isNotNull()).groupBy("song_id").agg(
        F.count_distinct(version).alias("versions"),
        F.min("duration").alias("min_duration"),
        F.max("duration").alias("max_duration"),
    )
    return g.where(F.col("versions") > 1)


SONG_ID_CONFLICTS_SQL = """
SELECT song_id, COUNT(DISTINCT (title, artist_id, year, duration)) AS versions,
       MIN(duration) AS min_duration, MAX(duration) AS max_duration
FROM song_catalog WHERE song_id IS NOT NULL GROUP BY song_id
HAVING COUNT(DISTINCT (title, artist_id, year, duration)) > 1
"""


def _orphans(refs: DataFrame, key: str, dim: DataFrame, dim_key: str) -> DataFrame:
    """Rows of ``refs`` (pre-counted in column n) whose non-NULL key is missing from ``dim``."""
    present = dim.select(F.col(dim_key).alias(key)).where(F.col(key).isNotNull()).distinct()
    return refs.where(F.col(key).isNotNull()).join(present, key, "left_anti").agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("violations")
    )


def referential_integrity_check(
    fact: DataFrame, users: DataFrame, songs: DataFrame, artists: DataFrame, time: DataFrame
) -> DataFrame:
    """Fact and song references that do not resolve to a dimension row, per check."""
    def counted(df: DataFrame, key: str) -> DataFrame:
        return df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))

    checks = [
        ("songplays.song_id", _orphans(counted(fact, "song_id"), "song_id", songs, "song_id")),
        ("songplays.artist_id", _orphans(counted(fact, "artist_id"), "artist_id", artists, "artist_id")),
        ("songplays.user_id", _orphans(counted(fact, "user_id"), "user_id", users, "user_id")),
        ("songplays.start_time", _orphans(counted(fact, "start_time"), "start_time", time, "start_time")),
        ("songs.artist_id", _orphans(counted(songs, "artist_id"), "artist_id", artists, "artist_id")),
    ]
    out = None
    for name, df in checks:
        row = df.select(F.lit(name).alias("check_name"), "violations")
        out = row if out is None else out.unionByName(row)
    return out


def audit_duplicate_keys(star_tables: dict[str, DataFrame]) -> DataFrame:
    """Declared primary-key values that occur on more than one row, per star table."""
    out = None
    for table, key in PRIMARY_KEYS.items():
        df = star_tables[table]
        text = (
            F.date_format(F.col(key), "yyyy-MM-dd HH:mm:ss")
            if dict(df.dtypes)[key] == "timestamp"
            else F.col(key).cast("string")
        )
        dup = df.groupBy(key).agg(F.count(F.lit(1)).alias("row_count")).where(F.col("row_count") > 1).select(
            F.lit(table).alias("table_name"), text.alias("key_value"), "row_count"
        )
        out = dup if out is None else out.unionByName(dup)
    return out


def required_null_counts(star_tables: dict[str, DataFrame]) -> DataFrame:
    """NULL count of every required column of the given star tables."""
    out = None
    for table, df in star_tables.items():
        cols = REQUIRED_COLUMNS[table]
        pairs = ", ".join(f"'{table}', '{c}', `{c}`" for c in cols)
        counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols]).selectExpr(
            f"stack({len(cols)}, {pairs}) AS (table_name, column_name, null_rows)"
        )
        out = counts if out is None else out.unionByName(counts)
    return out


def _unmatched_plays(events: DataFrame, catalog: DataFrame, *keys: Column) -> DataFrame:
    """Plays without an exact catalog record, counted (``n``) by song, artist, length and ``keys``, with their ``reason``.

    Counting comes first, so the normalizing UDF and the reason joins touch each distinct key once.
    """
    exact = catalog.select(
        F.col("title").alias("song"), F.col("artist_name").alias("artist"), F.col("duration").alias("length")
    ).distinct()
    unmatched = (
        plays_of(events)
        .join(exact, ["song", "artist", "length"], "left_anti")
        .groupBy("song", "artist", "length", *keys)
        .agg(F.count(F.lit(1)).alias("n"))
    )
    names = catalog.select(F.col("title").alias("song"), F.col("artist_name").alias("artist")).distinct()
    norm_cat = catalog.select("title", "artist_name", "duration").distinct().select(
        normalized_text("title").alias("nt"), normalized_text("artist_name").alias("na"), "duration"
    )
    norm_dur = norm_cat.select("nt", "na", F.col("duration").alias("length"), F.lit(True).alias("_text")).distinct()
    norm_names = norm_cat.select("nt", "na", F.lit(True).alias("_names")).distinct()
    u = unmatched.withColumn("nt", normalized_text("song")).withColumn("na", normalized_text("artist"))
    u = (
        u.join(names.withColumn("_dur", F.lit(True)), ["song", "artist"], "left")
        .join(norm_dur, ["nt", "na", "length"], "left")
        .join(norm_names, ["nt", "na"], "left")
    )
    reason = (
        F.when(F.col("song").isNull() | F.col("artist").isNull(), "not_in_catalog")
        .when(F.col("_dur"), "duration_mismatch")
        .when(F.col("_text"), "text_mismatch")
        .when(F.col("_names"), "text_and_duration_mismatch")
        .otherwise("not_in_catalog")
    )
    return u.withColumn("reason", reason)


def unmatched_play_reasons(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Why plays found no exact catalog record, per reason: plays and distinct (song, artist) pairs."""
    return _unmatched_plays(events, catalog).groupBy("reason").agg(
        F.sum("n").alias("plays"), F.count_distinct(F.struct("song", "artist")).alias("distinct_songs")
    )


def catalog_match_by_reason_daily(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Unmatched plays per UTC day and reason, beside all plays of the day: shows when catalog deliveries got worse."""
    day = utc_day("ts").alias("day")
    reasons = _unmatched_plays(events, catalog, day).groupBy("day", "reason").agg(F.sum("n").alias("plays"))
    return reasons.join(plays_of(events).groupBy(day).agg(F.count("*").alias("day_plays")), "day")


def plays_of(events: DataFrame) -> DataFrame:
    return events.where(is_play())


UNMATCHED_PLAY_REASONS_SQL = r"""
WITH p AS (SELECT song, artist, length FROM play_log WHERE page = 'NextSong' AND userId IS NOT NULL),
u AS (SELECT * FROM p WHERE NOT EXISTS (
        SELECT 1 FROM song_catalog c WHERE c.title = p.song AND c.artist_name = p.artist AND c.duration = p.length)),
cat AS (SELECT lower(regexp_replace(nfc_normalize(title), '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g')) AS nt,
               lower(regexp_replace(nfc_normalize(artist_name), '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g')) AS na,
               title, artist_name, duration FROM song_catalog),
r AS (
  SELECT u.song, u.artist,
    CASE WHEN u.song IS NULL OR u.artist IS NULL THEN 'not_in_catalog'
         WHEN EXISTS (SELECT 1 FROM cat WHERE cat.title = u.song AND cat.artist_name = u.artist) THEN 'duration_mismatch'
         WHEN EXISTS (SELECT 1 FROM cat WHERE cat.nt = lower(regexp_replace(nfc_normalize(u.song), '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g'))
                        AND cat.na = lower(regexp_replace(nfc_normalize(u.artist), '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g'))
                        AND cat.duration = u.length) THEN 'text_mismatch'
         WHEN EXISTS (SELECT 1 FROM cat WHERE cat.nt = lower(regexp_replace(nfc_normalize(u.song), '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g'))
                        AND cat.na = lower(regexp_replace(nfc_normalize(u.artist), '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g'))) THEN 'text_and_duration_mismatch'
         ELSE 'not_in_catalog' END AS reason
  FROM u
)
SELECT reason, COUNT(*) AS plays, COUNT(DISTINCT (song, artist)) AS distinct_songs FROM r GROUP BY reason
"""

CATALOG_MATCH_BY_REASON_DAILY_SQL = r"""
WITH p AS (SELECT song, artist, length, CAST(make_timestamp(ts * 1000) AS DATE) AS day FROM play_log WHERE page = 'NextSong' AND userId IS NOT NULL),
u AS (SELECT * FROM p WHERE NOT EXISTS (
        SELECT 1 FROM song_catalog c WHERE c.title = p.song AND c.artist_name = p.artist AND c.duration = p.length)),
cat AS (SELECT lower(regexp_replace(nfc_normalize(title), '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g')) AS nt,
               lower(regexp_replace(nfc_normalize(artist_name), '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g')) AS na,
               title, artist_name, duration FROM song_catalog),
r AS (
  SELECT u.day,
    CASE WHEN u.song IS NULL OR u.artist IS NULL THEN 'not_in_catalog'
         WHEN EXISTS (SELECT 1 FROM cat WHERE cat.title = u.song AND cat.artist_name = u.artist) THEN 'duration_mismatch'
         WHEN EXISTS (SELECT 1 FROM cat WHERE cat.nt = lower(regexp_replace(nfc_normalize(u.song), '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g'))
                        AND cat.na = lower(regexp_replace(nfc_normalize(u.artist), '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g'))
                        AND cat.duration = u.length) THEN 'text_mismatch'
         WHEN EXISTS (SELECT 1 FROM cat WHERE cat.nt = lower(regexp_replace(nfc_normalize(u.song), '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g'))
                        AND cat.na = lower(regexp_replace(nfc_normalize(u.artist), '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g'))) THEN 'text_and_duration_mismatch'
         ELSE 'not_in_catalog' END AS reason
  FROM u
)
SELECT day, reason, COUNT(*) AS plays, (SELECT COUNT(*) FROM p WHERE p.day = r.day) AS day_plays FROM r GROUP BY day, reason
"""


REFERENTIAL_INTEGRITY_CHECK_SQL = STAR_CTES + """
, users AS (SELECT DISTINCT userId AS user_id, firstName, lastName, gender, level FROM plays)
SELECT 'songplays.song_id' AS check_name,
       (SELECT COUNT(*) FROM fact WHERE song_id IS NOT NULL AND song_id NOT IN (SELECT song_id FROM songs)) AS violations
UNION ALL SELECT 'songplays.artist_id',
       (SELECT COUNT(*) FROM fact WHERE artist_id IS NOT NULL AND artist_id NOT IN (SELECT artist_id FROM artists))
UNION ALL SELECT 'songplays.user_id',
       (SELECT COUNT(*) FROM fact WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM users))
UNION ALL SELECT 'songplays.start_time',
       (SELECT COUNT(*) FROM fact WHERE start_time NOT IN (SELECT start_time FROM time))
UNION ALL SELECT 'songs.artist_id',
       (SELECT COUNT(*) FROM songs WHERE artist_id IS NOT NULL AND artist_id NOT IN (SELECT artist_id FROM artists))
"""

AUDIT_DUPLICATE_KEYS_SQL = STAR_CTES + """
, users AS (SELECT DISTINCT userId AS user_id, firstName, lastName, gender, level FROM plays)
SELECT 'users' AS table_name, CAST(user_id AS VARCHAR) AS key_value, COUNT(*) AS row_count FROM users GROUP BY user_id HAVING COUNT(*) > 1
UNION ALL SELECT 'songs', song_id, COUNT(*) FROM songs GROUP BY song_id HAVING COUNT(*) > 1
UNION ALL SELECT 'artists', artist_id, COUNT(*) FROM artists GROUP BY artist_id HAVING COUNT(*) > 1
UNION ALL SELECT 'time', strftime(start_time, '%Y-%m-%d %H:%M:%S'), COUNT(*) FROM time GROUP BY start_time HAVING COUNT(*) > 1
"""

ENFORCE_REQUIRED_COLUMNS_SQL = STAR_CTES + """
, users AS (SELECT DISTINCT userId AS user_id, firstName, lastName, gender, level FROM plays)
SELECT * FROM (VALUES
  ('songplays', 'start_time', (SELECT COUNT(*) FROM fact WHERE start_time IS NULL)),
  ('songplays', 'user_id', (SELECT COUNT(*) FROM fact WHERE user_id IS NULL)),
  ('users', 'user_id', (SELECT COUNT(*) FROM users WHERE user_id IS NULL)),
  ('songs', 'song_id', (SELECT COUNT(*) FROM songs WHERE song_id IS NULL)),
  ('songs', 'title', (SELECT COUNT(*) FROM songs WHERE title IS NULL)),
  ('songs', 'artist_id', (SELECT COUNT(*) FROM songs WHERE artist_id IS NULL)),
  ('artists', 'artist_id', (SELECT COUNT(*) FROM artists WHERE artist_id IS NULL)),
  ('artists', 'name', (SELECT COUNT(*) FROM artists WHERE name IS NULL)),
  ('time', 'start_time', (SELECT COUNT(*) FROM time WHERE start_time IS NULL))
) AS t(table_name, column_name, null_rows)
"""
