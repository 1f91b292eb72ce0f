"""Warehouse commits: append-only loads, failed inserts, resumed runs and resets."""

import pytest
from pyspark.sql import functions as F

from tunestar import jobs
from tunestar.operators import star
from tunestar.plans import pipeline, published
from tunestar.session import scratch_path
from tunestar.sources import tables


def _inputs(spark, folder):
    return tables.play_log(spark, folder), tables.song_catalog(spark, folder)


def test_populate_star_counts_and_rerun_without_reset(spark, small):
    events, catalog = _inputs(spark, small)
    wh = pipeline.open_warehouse(spark, scratch_path(spark, "t-wh"))
    first = {r["table_name"]: r["row_count"] for r in pipeline.populate_star(wh, events, catalog).collect()}
    assert first["songplays"] == star.build_songplays(events, catalog).count()
    assert first["users"] == star.build_users(events).count()
    assert first["time"] == star.build_time(star.build_songplays(events, catalog)).count()
    second = {r["table_name"]: r["row_count"] for r in pipeline.populate_star(wh, events, catalog).collect()}
    assert second == {k: 2 * v for k, v in first.items()}
    ids = wh.table("songplays").select("songplay_id")
    assert ids.distinct().count() == ids.count()


def test_failed_insert_commits_nothing(spark, small):
    events, catalog = _inputs(spark, small)
    wh = pipeline.open_warehouse(spark, scratch_path(spark, "t-wh"))
    # A catalog record with a song id but no title must fail the songs insert.
    broken = catalog.withColumn("title", F.when(F.col("song_id") == F.lit(catalog.first()["song_id"]), None).otherwise(F.col("title")))
    with pytest.raises(Exception):
        pipeline.populate_star(wh, events, broken)
    assert wh.row_count("songplays") > 0 and wh.row_count("users") > 0
    assert wh.row_count("songs") == 0 and wh.table("songs").count() == 0
    assert wh.row_count("artists") == 0 and wh.row_count("time") == 0


def test_resume_after_stop_equals_one_run(spark, small):
    events, catalog = _inputs(spark, small)
    once = pipeline.open_warehouse(spark, scratch_path(spark, "t-wh"))
    expected = {r["table_name"]: r["row_count"] for r in pipeline.populate_star(once, events, catalog).collect()}
    wh = pipeline.open_warehouse(spark, scratch_path(spark, "t-wh"))
    with pytest.raises(pipeline.StopRequested):
        pipeline.populate_star(wh, events, catalog, run="r", stop_after="users")
    got = {r["table_name"]: r["row_count"] for r in pipeline.populate_star(wh, events, catalog, run="r").collect()}
    assert got == expected


def test_tables_are_queried_by_name_until_dropped(spark, small):
    events, catalog = _inputs(spark, small)
    wh = pipeline.open_warehouse(spark, scratch_path(spark, "t-wh"))
    published.create_tables(wh, "t_named")
    assert set(published.row_counts(spark, "t_named").values()) == {0}
    assert spark.table("t_named.time").drop("batch").schema == wh.schemas["time"]
    pipeline.populate_star(wh, events, catalog)
    published.publish(wh, "t_named")
    by_level = {r[0]: r[1] for r in spark.sql("SELECT level, count(*) FROM t_named.songplays GROUP BY level").collect()}
    assert by_level == {r["level"]: r["total_plays"] for r in jobs.engagement_by_level(spark, small).collect()}
    pipeline.populate_star(wh, events, catalog)
    published.publish(wh, "t_named")
    assert spark.table("t_named.songplays").count() == 2 * sum(by_level.values())
    published.reset_tables(wh, "t_named")
    assert set(published.row_counts(spark, "t_named").values()) == {0}
    published.drop_tables(wh, "t_named")
    assert set(published.row_counts(spark, "t_named").values()) == {None}


def test_fact_is_stored_in_order_of_start_time(spark, small):
    # Ids rise with the place of a row in what one insert stores.
    starts = [r["start_time"] for r in jobs.build_songplays(spark, small).orderBy("songplay_id").collect()]
    assert starts == sorted(starts) and len(starts) > 100


def test_reports_on_stored_tables_equal_the_reports(spark, small):
    rows = jobs.warehouse_reports(spark, small).collect()
    for name, label, plays in (
        ("top_songs", "title", "play_count"), ("usage_by_hour", "hour", "total_plays"), ("engagement_by_level", "level", "total_plays"),
        ("top_artists", "artist_name", "total_plays"), ("top_locations", "location", "total_plays"),
    ):
        expected = [(i, None if r[label] is None else str(r[label]), r[plays]) for i, r in enumerate(getattr(jobs, name)(spark, small).collect(), 1)]
        assert sorted((r["position"], r["label"], r["plays"]) for r in rows if r["report"] == name) == expected


def test_strict_load_fails_without_writing(spark, small):
    wh = pipeline.open_warehouse(spark, scratch_path(spark, "t-wh"))
    lines = tables.log_lines(spark, small)
    with pytest.raises(Exception):
        pipeline.load_event_lines(wh, lines, strict=True)
    assert wh.row_count("staging_events") == 0
    pipeline.load_event_lines(wh, lines)
    good, bad = wh.row_count("staging_events"), wh.row_count("event_quarantine")
    assert good > 0 and bad > 0


def test_incremental_load_adds_only_new_files(spark, small):
    wh = pipeline.open_warehouse(spark, scratch_path(spark, "t-wh"))
    lines = tables.log_lines(spark, small)
    files = sorted(r["src_file"] for r in lines.select("src_file").distinct().collect())
    first_half = lines.where(F.col("src_file").isin(files[: len(files) // 2]))
    pipeline.load_new_event_files(wh, first_half)
    partial = wh.row_count("staging_events")
    pipeline.load_new_event_files(wh, lines)
    full = wh.row_count("staging_events")
    pipeline.load_new_event_files(wh, lines)
    assert 0 < partial < full == wh.row_count("staging_events")
    reference = pipeline.open_warehouse(spark, scratch_path(spark, "t-wh"))
    pipeline.load_event_lines(reference, lines)
    assert full == reference.row_count("staging_events")


def test_a_load_after_a_reset_starts_over(spark, small):
    events, catalog = _inputs(spark, small)
    wh = pipeline.open_warehouse(spark, scratch_path(spark, "t-wh"))
    first = {r["table_name"]: r["row_count"] for r in pipeline.populate_star(wh, events, catalog, run="nightly").collect()}
    pipeline.reset_warehouse(wh)
    again = {r["table_name"]: r["row_count"] for r in pipeline.populate_star(wh, events, catalog, run="nightly").collect()}
    assert again == first and first["songplays"] > 0


def test_insert_matches_columns_by_position(spark):
    wh = pipeline.open_warehouse(spark, scratch_path(spark, "t-wh"))
    columns = wh.schemas["users"].fieldNames()
    wh.insert("users", spark.range(1).select(F.lit(7).alias("z"), *[F.lit(f"v{i}").alias(f"a{i}") for i in range(1, len(columns))]))
    row = wh.table("users").first()
    assert tuple(row) == (7, *[f"v{i}" for i in range(1, len(columns))])


def test_incomplete_tables_are_named_and_not_written(spark, small):
    events, catalog = _inputs(spark, small)
    wh = pipeline.open_warehouse(spark, scratch_path(spark, "t-wh"))
    artists = star.build_artists(catalog)
    broken = artists.unionByName(artists.limit(3).withColumn("name", F.lit(None).cast("string")))
    counts = pipeline.insert_complete(wh, {"users": star.build_users(events), "artists": broken}).collect()
    assert {(r.table_name, r.column_name): r.null_rows for r in counts} == {("users", "user_id"): 0, ("artists", "artist_id"): 0, ("artists", "name"): 3}
    assert wh.row_count("artists") == 0 and wh.row_count("users") == star.build_users(events).count()
