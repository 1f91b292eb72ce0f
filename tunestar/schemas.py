"""Table schemas of the warehouse.

Staging tables keep the logger's and the catalog's field names and order; the
star tables use the warehouse names.  Ids are 64-bit so that listener and
session ids of a large service fit.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def table_schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, kind, True) for name, kind in fields])


S, I, L, D, T = StringType(), IntegerType(), LongType(), DoubleType(), TimestampType()

# The 18 logged event fields, in the logger's order.
EVENT_FIELDS = (
    ("artist", S), ("auth", S), ("firstName", S), ("gender", S), ("itemInSession", I),
    ("lastName", S), ("length", D), ("level", S), ("location", S), ("method", S),
    ("page", S), ("registration", L), ("sessionId", L), ("song", S), ("status", I),
    ("ts", L), ("userAgent", S), ("userId", L),
)
STAGING_EVENTS = table_schema(*EVENT_FIELDS, ("src_file", S))

# The 10 fields of a catalog record, in the catalog's order.
CATALOG_FIELDS = (
    ("num_songs", I), ("artist_id", S), ("artist_latitude", D), ("artist_longitude", D),
    ("artist_location", S), ("artist_name", S), ("song_id", S), ("title", S),
    ("duration", D), ("year", I),
)
STAGING_SONGS = table_schema(*CATALOG_FIELDS, ("src_file", S))

SONGPLAYS = table_schema(
    ("songplay_id", L), ("start_time", T), ("user_id", L), ("level", S), ("song_id", S),
    ("artist_id", S), ("session_id", L), ("location", S), ("user_agent", S),
)
USERS = table_schema(("user_id", L), ("first_name", S), ("last_name", S), ("gender", S), ("level", S))
SONGS = table_schema(("song_id", S), ("title", S), ("artist_id", S), ("year", I), ("duration", D))
ARTISTS = table_schema(("artist_id", S), ("name", S), ("location", S), ("latitude", D), ("longitude", D))
TIME = table_schema(
    ("start_time", T), ("hour", I), ("day", I), ("week", I), ("month", I), ("year", I),
    ("weekday", I),
)

# Staging tables as the JSON loaders fill them: each row keeps where it came from.
LOADED_EVENTS = table_schema(*EVENT_FIELDS, ("src_file", S), ("line_no", I))
LOADED_SONGS = table_schema(*CATALOG_FIELDS, ("path", S))

# The listener dimension as one current row per listener, with the time of the play it came from.
USERS_CURRENT = table_schema(
    ("user_id", L), ("first_name", S), ("last_name", S), ("gender", S), ("level", S), ("updated_at", T),
)

WAREHOUSE_TABLES = {
    "staging_events": LOADED_EVENTS,
    "staging_songs": LOADED_SONGS,
    "songplays": SONGPLAYS,
    "users": USERS,
    "songs": SONGS,
    "artists": ARTISTS,
    "time": TIME,
}
STAR_TABLES = ("songplays", "users", "songs", "artists", "time")

# Declared primary key of each star table (informational: duplicates are kept).
PRIMARY_KEYS = {
    "songplays": "songplay_id",
    "users": "user_id",
    "songs": "song_id",
    "artists": "artist_id",
    "time": "start_time",
}

# Columns whose order the tables are stored in.
SORT_COLUMNS = {"songplays": "start_time", "time": "start_time", "day_listeners": "day"}

# Columns that may never hold NULL in a star table.
REQUIRED_COLUMNS = {
    "songplays": ("start_time", "user_id"),
    "users": ("user_id",),
    "songs": ("song_id", "title", "artist_id"),
    "artists": ("artist_id", "name"),
    "time": ("start_time",),
}

# Bookkeeping tables of the loaders.
EVENT_QUARANTINE = table_schema(("src_file", S), ("line_no", I), ("line", S), ("reason", S))
SONG_QUARANTINE = table_schema(("path", S), ("body", S), ("reason", S))
LOADED_FILES = table_schema(("src_file", S))

# Columns that name a listener.
LISTENER_COLUMNS = {"staging_events": "userId", "user_snapshot": "user_id", "songplays": "user_id", "users": "user_id"}

LOAD_TABLES = {
    "event_quarantine": EVENT_QUARANTINE,
    "song_quarantine": SONG_QUARANTINE,
    "loaded_files": LOADED_FILES,
}
