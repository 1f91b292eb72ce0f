"""DuckDB SQL for the star tables over the staged inputs.

Reference SQL for tests: ``play_log`` and ``song_catalog`` are registered as
views, and each report's reference query is this prefix followed by its own
SELECT.  Ratios are rounded with integer arithmetic so that halves go away
from zero on the exact quotient.
"""

STAR_CTES = """
WITH plays AS (
    SELECT * FROM play_log WHERE page = 'NextSong' AND userId IS NOT NULL
), fact AS (
    SELECT make_timestamp((p.ts // 1000) * 1000000) AS start_time,
           p.userId AS user_id, p.level, c.song_id, c.artist_id,
           p.sessionId AS session_id, p.location, p.userAgent AS user_agent
    FROM plays p LEFT JOIN song_catalog c
      ON p.song = c.title AND p.artist = c.artist_name AND p.length = c.duration
), songs AS (
    SELECT DISTINCT song_id, title, artist_id, year, duration
    FROM song_catalog WHERE song_id IS NOT NULL
), artists AS (
    SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location,
           artist_latitude AS latitude, artist_longitude AS longitude
    FROM song_catalog WHERE artist_id IS NOT NULL
), time AS (
    SELECT start_time,
           CAST(hour(start_time) AS INTEGER) AS hour,
           CAST(day(start_time) AS INTEGER) AS day,
           CAST(weekofyear(start_time) AS INTEGER) AS week,
           CAST(month(start_time) AS INTEGER) AS month,
           CAST(year(start_time) AS INTEGER) AS year,
           CAST(dayofweek(start_time) AS INTEGER) AS weekday
    FROM (SELECT DISTINCT start_time FROM fact)
)
"""


def ratio_sql(num: str, den: str, digits: int = 2) -> str:
    """DuckDB text for num / den rounded half away from zero, exactly."""
    scale = 10**digits
    return f"((2 * {scale} * ({num}) + ({den})) // (2 * ({den}))) / {float(scale)}"


BUILD_TIME_SQL = STAR_CTES + "SELECT * FROM time"

_COUNTS = """
, users AS (SELECT DISTINCT userId, firstName, lastName, gender, level FROM plays)
"""

ROW_COUNT_SUMMARY_SQL = STAR_CTES + _COUNTS + """
SELECT 'staging_events' AS table_name, (SELECT COUNT(*) FROM play_log) AS row_count
UNION ALL SELECT 'staging_songs', (SELECT COUNT(*) FROM song_catalog)
UNION ALL SELECT 'songplays', (SELECT COUNT(*) FROM fact)
UNION ALL SELECT 'users', (SELECT COUNT(*) FROM users)
UNION ALL SELECT 'songs', (SELECT COUNT(*) FROM songs)
UNION ALL SELECT 'artists', (SELECT COUNT(*) FROM artists)
UNION ALL SELECT 'time', (SELECT COUNT(*) FROM time)
"""

POPULATE_STAR_SQL = STAR_CTES + _COUNTS + """
SELECT table_name, n AS rows_inserted, n AS row_count FROM (
    SELECT 'songplays' AS table_name, (SELECT COUNT(*) FROM fact) AS n
    UNION ALL SELECT 'users', (SELECT COUNT(*) FROM users)
    UNION ALL SELECT 'songs', (SELECT COUNT(*) FROM songs)
    UNION ALL SELECT 'artists', (SELECT COUNT(*) FROM artists)
    UNION ALL SELECT 'time', (SELECT COUNT(*) FROM time)
)
"""

PLAYS_PER_DAY_SQL = STAR_CTES + "SELECT CAST(start_time AS DATE) AS day, COUNT(*) AS plays FROM fact GROUP BY 1"

PLAYS_PER_HOUR_SQL = STAR_CTES + "SELECT CAST(hour(start_time) AS INTEGER) AS hour, COUNT(*) AS plays FROM fact GROUP BY 1"

STAR_PARTITION_COUNTS_SQL = STAR_CTES + _COUNTS + """
SELECT 'songplays' AS table_name, 'year=' || year(start_time) || '/month=' || month(start_time) AS partition,
       COUNT(*) AS row_count FROM fact GROUP BY 2
UNION ALL SELECT 'users', '', COUNT(*) FROM users
UNION ALL SELECT 'songs', 'year=' || year || '/artist_id=' || artist_id, COUNT(*) FROM songs GROUP BY 2
UNION ALL SELECT 'artists', '', COUNT(*) FROM artists
UNION ALL SELECT 'time', 'year=' || year || '/month=' || month, COUNT(*) FROM time GROUP BY 2
"""
