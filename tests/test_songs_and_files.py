"""Song groups, recovered songs and file accounts against plain Python, with keys that hold most rows."""

import random
import unicodedata
from collections import defaultdict

from tests.helpers import rows_of
from tunestar import jobs
from tunestar.operators.components import connected_components
from tunestar.plans import reconcile, sessions, songs
from tunestar.sources import loaders, tables

CATALOG = "song_id string, title string, artist_id string, artist_name string, duration double"


def plain(text):
    return None if text is None else unicodedata.normalize("NFC", text).strip().lower()


def grouped(records):
    root = {r[0]: r[0] for r in records}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    first = {}
    for song, title, artist, name, _ in records:
        for key in (("id", plain(title), artist), ("name", plain(title), plain(name))):
            if title is not None and key[2] is not None:
                a, b = sorted((find(song), find(first.setdefault(key, song))))
                root[b] = a
    sizes = defaultdict(int)
    for s in root:
        sizes[find(s)] += 1
    return [(s, find(s), sizes[find(s)]) for s in root]


def test_songs_in_one_group(spark, odd):
    r = random.Random(2)
    records = [(f"S{r.randrange(300):03}", r.choice(["Rain", " rain", "Café", "Café", f"t{r.randrange(200)}"]), f"A{r.randrange(90)}", f"n{r.randrange(90)}", 1.0) for _ in range(500)]
    # A long chain, and a title that hundreds of records of one artist share.
    records += [(f"C{i:03}", f"c{(i + k) // 2}", "AC", "chain", 1.0) for i in range(60) for k in (0, 1)]
    records += [(f"H{i:03}", "hit", "AH", None, 1.0) for i in range(400)] + [("N1", None, "AH", "x", 1.0), ("N2", None, "AH", "x", 1.0)]
    found = songs.canonical_songs(spark.createDataFrame(records + records[:50], CATALOG))
    assert rows_of(found.collect()) == rows_of(grouped(records))
    catalog = tables.song_catalog(spark, odd).select("song_id", "title", "artist_id", "artist_name", "duration").collect()
    assert rows_of(jobs.canonical_songs(spark, odd).collect()) == rows_of(grouped([tuple(c) for c in catalog]))


def test_components_of_texts(spark):
    links = spark.createDataFrame([("b", "c"), ("c", "a"), ("x", "x"), ("z", "y")], "a string, b string")
    assert sorted(map(tuple, connected_components(links).collect())) == [("b", "a"), ("c", "a"), ("z", "y")]


def test_closest_record_of_a_common_title(spark):
    r = random.Random(4)
    catalog = [(f"S{i}", r.choice(["Hit", "hit "]), f"A{i % 3}", "Band", round(r.uniform(100, 300), 1)) for i in range(500)]
    events = [("NextSong", 1, "HIT", "band", round(r.uniform(90, 310), 1)) for _ in range(300)] + [("NextSong", 1, "none", "band", 3.0), ("Home", 1, "Hit", "Band", 1.0)]
    log = spark.createDataFrame(events, "page string, userId long, song string, artist string, length double")
    expected = []
    for length in {e[4] for e in events[:300]}:
        gap, song, artist = min((abs(c[4] - length), c[0], c[2]) for c in catalog)
        expected.append(("HIT", "band", length, sum(e[4] == length for e in events[:300]), song, artist, gap))
    assert rows_of(songs.recover_unmatched_songs(log, spark.createDataFrame(catalog, CATALOG)).collect()) == rows_of(expected)


def test_every_line_is_accounted_for(spark, odd):
    lines = tables.log_lines(spark, odd)
    content = defaultdict(set)
    for f, n, text in lines.collect():
        content[f].add((n, text))
    rows = reconcile.reconcile_event_files(lines).collect()
    assert {r.src_file: r.same_content_files for r in rows} == {f: sum(c == o for o in content.values()) for f, c in content.items()}
    assert all(r.lines == r.blank_lines + r.bad_lines + r.staged_rows for r in rows) and max(r.same_content_files for r in rows) > 1
    good = loaders.good_events(loaders.parse_event_lines(lines))
    assert sum(r.staged_rows for r in rows) == good.count() and sum(r.lines for r in rows) == lines.count()
    assert sum(r.plays for r in rows) == good.where("page = 'NextSong' AND userId IS NOT NULL").count()


def test_feedback_in_a_huge_session(spark):
    r = random.Random(6)
    pages = ["NextSong"] * 3 + ["Thumbs Up", "Thumbs Down", "Add to Playlist", "Home"]
    # Made-up events of one session over three days, some at the same place.
    events = [(1, 7, r.randrange(0, 3 * 86_400_000, 600_000), r.randrange(2), r.choice(pages), r.choice(["a", "b", None]), "x") for _ in range(1500)]
    log = spark.createDataFrame(events, "userId long, sessionId long, ts long, itemInSession int, page string, song string, artist string")
    rows = set(events)
    expected = defaultdict(lambda: [0, 0, 0, 0])
    for e in rows:
        if e[4] == "NextSong" and e[5]:
            expected[e[5]][0] += 1
        elif e[4] in sessions.FEEDBACK:
            places = [p[2:4] for p in rows if p[4] == "NextSong" and p[2:4] < e[2:4]]
            for song in {p[5] for p in rows if places and p[4] == "NextSong" and p[2:4] == max(places)} - {None}:
                expected[song][1 + list(sessions.FEEDBACK).index(e[4])] += 1
    assert rows_of(sessions.song_feedback(log).collect()) == rows_of((s, "x", *n) for s, n in expected.items())
