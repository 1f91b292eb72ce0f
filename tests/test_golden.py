"""A tiny hand-made warehouse with answers worked out by hand.

All rows are made up for this test: fourteen events and eight catalog
records that exercise the join, duplicate and calendar edge cases.
"""

import datetime as dt

import pytest

from tunestar.operators import star
from tunestar.plans import quality, reports
from tunestar.schemas import STAGING_EVENTS, STAGING_SONGS

CATALOG = [
    # song_id, title, artist_id, artist_name, location, lat, lon, duration, year
    ("S1", "Alpha", "A1", "Ann", "Oslo", 59.9, 10.7, 200.5, 2001),
    ("S2", "Beta", "A1", "Ann", "Oslo", 59.9, 10.7, 180.25, 0),
    ("S3", "Alpha", "A1", "Ann", "Oslo", 59.9, 10.7, 320.125, 2005),
    ("S4", "Gamma", "A2", "Bo", None, None, None, 150.0, 1999),
    ("S5", "Delta", "A2", "Bo & Cy", None, None, None, 99.5, 2010),
    ("S6", "Echo", "A3", "Di", "Lima", -12.0, -77.0, 60.0, 2018),
    ("S6", "Echo", "A3", "Di", "Lima", -12.0, -77.0, 60.0, 2018),
    (None, "Ghost", None, "Nobody", None, None, None, 10.0, 0),
]

EVENTS = [
    # ts, userId, level, page, song, artist, length, location
    (1546210800100, 1, "free", "NextSong", "Alpha", "Ann", 200.5, "X"),
    (1546210800900, 2, "paid", "NextSong", "Alpha", "Ann", 200.5, "X"),
    (1546214400000, 1, "paid", "NextSong", "Alpha", "Ann", 200.5, "X"),
    (1546214460000, 2, "paid", "NextSong", "Beta", "Ann", 180.25, "X"),
    (1546214520000, 3, "free", "NextSong", "Alpha", "Ann", 320.125, "Y"),
    (1546218000000, 3, "free", "NextSong", "Alpha", "Ann", 200.51, "Y"),
    (1546218060000, 2, "paid", "NextSong", "Gamma", "Bo", 150.0, "X"),
    (1546218120000, 4, "free", "NextSong", "Echo", "Di", 60.0, None),
    (1546218180000, 4, "free", "NextSong", "Ghost", "Nobody", 10.0, None),
    (1546218240000, 1, "paid", "NextSong", "alpha", "Ann", 200.5, "X"),
    (1546218240000, 1, "paid", "NextSong", "alpha", "Ann", 200.5, "X"),
    (1546218300000, None, "free", "NextSong", "Alpha", "Ann", 200.5, "X"),
    (1546218360000, 5, "free", "Home", None, None, None, "Y"),
    (1546218420000, 3, "free", "NextSong", None, None, None, "Y"),
]


@pytest.fixture(scope="module")
def star_tables(spark):
    catalog = spark.createDataFrame(
        [(1, aid, lat, lon, loc, name, sid, title, dur, year, "f") for sid, title, aid, name, loc, lat, lon, dur, year in CATALOG],
        STAGING_SONGS,
    )
    events = spark.createDataFrame(
        [
            (artist, "Logged In", "F", None, 0, "L", length, level, loc, "PUT", page, 0, 7, song, 200, ts, "agent", uid, "f")
            for ts, uid, level, page, song, artist, length, loc in EVENTS
        ],
        STAGING_EVENTS,
    )
    fact = star.build_songplays(events, catalog)
    return {
        "songplays": fact,
        "users": star.build_users(events),
        "songs": star.build_songs(catalog),
        "artists": star.build_artists(catalog),
        "time": star.build_time(fact),
    }


def _tuples(df):
    return [tuple(r) for r in df.collect()]


def test_counts(star_tables):
    got = {name: df.count() for name, df in star_tables.items()}
    assert got == {"songplays": 13, "users": 5, "songs": 6, "artists": 4, "time": 10}


def test_time_rows(star_tables):
    first = _tuples(star_tables["time"].orderBy("start_time").limit(2))
    assert first == [
        (dt.datetime(2018, 12, 30, 23, 0), 23, 30, 52, 12, 2018, 0),
        (dt.datetime(2018, 12, 31, 0, 0), 0, 31, 1, 12, 2018, 1),
    ]


def test_reports(star_tables):
    t = star_tables
    assert _tuples(reports.top_songs(t["songplays"], t["songs"], t["artists"])) == [
        ("Alpha", "Ann", 3, 200.5), ("Echo", "Di", 2, 60.0), ("Alpha", "Ann", 1, 320.13),
        ("Beta", "Ann", 1, 180.25), ("Gamma", "Bo", 1, 150.0), ("Gamma", "Bo & Cy", 1, 150.0),
    ]
    assert _tuples(reports.usage_by_hour(t["songplays"], t["time"])) == [(0, 3, 3, 1.0), (1, 8, 4, 2.0), (23, 2, 2, 1.0)]
    assert _tuples(reports.engagement_by_level(t["songplays"])) == [("free", 7, 3, 2.33, 57.1), ("paid", 6, 2, 3.0, 66.7)]
    assert _tuples(reports.top_artists(t["songplays"], t["songs"], t["artists"])) == [("Ann", 5, 3, 3, 1.67)]
    assert _tuples(reports.top_locations(t["songplays"])) == [("X", 2, 7, 3.5)]


def test_key_audit(star_tables):
    got = sorted(_tuples(quality.audit_duplicate_keys(star_tables)))
    assert got == [("artists", "A2", 2), ("users", "1", 2)]
