"""Changes to stored tables leave them as a rebuild would make them, and leave all else alone."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.helpers import rows_of
from tunestar import jobs
from tunestar.operators import star
from tunestar.plans import erasure, late_catalog, pipeline, published, unique_star
from tunestar.plans.warehouse import Warehouse
from tunestar.schemas import USERS_CURRENT, WAREHOUSE_TABLES
from tunestar.session import scratch_path
from tunestar.sources import loaders, tables


@pytest.fixture
def wh(spark):
    return Warehouse(spark, scratch_path(spark, "t-upkeep"), {**WAREHOUSE_TABLES, "user_snapshot": USERS_CURRENT})


def test_late_catalog_records(spark, odd, wh):
    events, catalog = tables.play_log(spark, odd), tables.song_catalog(spark, odd)
    late = F.col("src_file").rlike(jobs.LATE_FOLDERS)
    known, arrived = catalog.where(~late), catalog.where(late)
    # One insert for each half of the log; only what changes is written anew.
    half = F.col("ts") < 1_796_500_000_000
    for part in (half, ~half):
        wh.append("songplays", star.fact_rows(events.where(part), known), "songplay_id")
    before = {r.songplay_id: r for r in wh.table("songplays").collect()}
    late_catalog.rematch_plays(wh, events, known, arrived)
    after = wh.table("songplays").collect()
    assert rows_of(r[1:] for r in after) == rows_of(star.fact_rows(events, catalog).collect())
    assert len({r.songplay_id for r in after}) == len(after) == wh.row_count("songplays")
    kept = [r for r in after if r.songplay_id in before]
    assert all(before[r.songplay_id] == r for r in kept)
    assert sum(r.song_id is None for r in after) < len(kept) < len(before)
    # Records that match nothing change no insert.
    batches = wh.batches("songplays")
    late_catalog.rematch_plays(wh, events, catalog, arrived.withColumn("title", F.lit("unheard of")))
    assert set(batches) < set(wh.batches("songplays")) and wh.row_count("songplays") == len(after)


def test_erased_listeners_leave_no_trace(spark, odd, wh):
    events = tables.play_log(spark, odd)
    early = F.col("ts") < 1_796_500_000_000
    for part in (early, ~early):
        wh.append("staging_events", events.where(part).withColumn("line_no", F.lit(0)))
        wh.append("songplays", star.fact_rows(events.where(part), tables.song_catalog(spark, odd)), "songplay_id")
    wh.append("users", star.build_users(events))
    wh.append("user_snapshot", tables.user_snapshot(spark, odd))
    names = {"staging_events": "userId", "songplays": "user_id", "users": "user_id", "user_snapshot": "user_id"}
    before = {n: Counter(map(tuple, wh.table(n).collect())) for n in names}
    # One listener of the later half only: its earlier inserts stay as they are.
    new = events.where(~early & F.col("userId").isNotNull()).select(F.col("userId").alias("user_id")).join(
        events.where(early).select(F.col("userId").alias("user_id")), "user_id", "left_anti").first()
    ids = [new.user_id, -5, None]
    batches = wh.batches("staging_events")
    counts, left = erasure.erase_listeners(wh, spark.createDataFrame([(i,) for i in ids], "user_id long"))
    assert wh.batches("staging_events")[0] == batches[0] and batches[1] not in wh.batches("staging_events") and left == []
    for r in counts.collect():
        at = wh.schemas[r.table_name].fieldNames().index(names[r.table_name])
        kept = Counter({row: n for row, n in before[r.table_name].items() if row[at] != new.user_id})
        assert Counter(map(tuple, wh.table(r.table_name).collect())) == kept
        assert (r.rows_before, r.rows_after) == (before[r.table_name].total(), kept.total()) and r.rows_erased == r.rows_before - r.rows_after
        # No file below the table's folder names the listener any more.
        files = spark.read.option("recursiveFileLookup", "true").parquet(f"{wh.root}/{r.table_name}")
        assert files.count() == kept.total() == wh.row_count(r.table_name)
    again, _ = erasure.erase_listeners(wh, spark.createDataFrame([(i,) for i in ids], "user_id long"))
    assert {r.rows_erased for r in again.collect()} == {0}
    last = wh.max_id("songplays")
    wh.append("songplays", star.fact_rows(events.limit(50), tables.song_catalog(spark, odd)), "songplay_id")
    assert wh.table("songplays").where(F.col("songplay_id") <= last).count() == wh.row_count("songplays") - wh._live_batches("songplays")[-1]["rows"]
    # Files of an earlier run are named, not deleted.
    other = Warehouse(spark, wh.root, wh.schemas)
    everyone = events.select(F.col("userId").alias("user_id"))
    _, left = erasure.erase_listeners(other, everyone)
    assert left and all(os.path.isdir(p) for p in left) and other.table("users").count() == 0


def test_rebuilt_tables_hold_one_load(spark, small):
    rows = {r.table_name: r for r in jobs.rebuild_warehouse(spark, small).collect()}
    alone = pipeline.open_warehouse(spark, scratch_path(spark, "t-wh"))
    pipeline.load_event_lines(alone, tables.log_lines(spark, small))
    pipeline.load_catalog_files(alone, tables.catalog_files(spark, small))
    pipeline.populate_star(alone, alone.table("staging_events"), alone.table("staging_songs"))
    assert {n: r.rows_after for n, r in rows.items()} == {n: alone.row_count(n) for n in WAREHOUSE_TABLES}
    assert {r.rows_created for r in rows.values()} == {0} and min(r.rows_before for r in rows.values()) > 0
    published.create_tables(alone, "t_rebuilt")
    published.publish(alone, "t_rebuilt")
    published.drop_tables(alone, "t_rebuilt")
    published.publish(alone, "t_rebuilt")
    assert set(published.row_counts(spark, "t_rebuilt").values()) == {0}


def test_few_erased_ids_do_not_move_all_rows(spark, wh, monkeypatch):
    wh.append("users", spark.createDataFrame([(i, "a", "b", "F", "free") for i in range(9)], wh.schemas["users"]))
    plans, write = [], wh.write_changed

    def seen(name, rows):
        plans.append(rows._jdf.queryExecution().sparkPlan().toString())
        return write(name, rows)

    monkeypatch.setattr(wh, "write_changed", seen)
    erasure.erase_listeners(wh, spark.createDataFrame([(1,)], "user_id long"))
    assert len(plans) == 1 and "BroadcastHashJoin" in plans[0]


def test_unique_listeners_need_no_distinct_plays(spark, small, wh, monkeypatch):
    """Telling repeated plays apart moves whole rows, and the best row of a listener doesn't depend on it."""
    plans, write = {}, wh.write_batch

    def seen(name, rows, id_column=None):
        plans[name] = rows._jdf.queryExecution().optimizedPlan().toString()
        return write(name, rows, id_column)

    monkeypatch.setattr(wh, "write_batch", seen)
    unique_star.load_unique_star(wh, tables.play_log(spark, small), tables.song_catalog(spark, small))
    assert plans["users"].count("Aggregate") == 1
