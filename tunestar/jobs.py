"""Ready-to-run jobs: each takes a SparkSession and a data folder and returns a DataFrame.

The data folder holds the staged input tables (see :mod:`tunestar.sources.tables`).
Jobs that write (warehouse loads, layouts, streams) put their tables in a
fresh folder under the session's ``spark.checkpoint.dir`` and return what they
read back.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestar.operators import star
from tunestar.plans import (
    activity,
    approximate,
    audience,
    blocks,
    daily_usage,
    dimensions,
    erasure,
    features,
    graphs,
    late_catalog,
    layouts,
    models,
    pipeline,
    published,
    quality,
    reconcile,
    recovery,
    reports,
    sessions,
    similarity,
    songs,
    unique_star,
)
from tunestar.plans.warehouse import Warehouse, enforce_required
from tunestar.schemas import LOAD_TABLES, USERS_CURRENT, WAREHOUSE_TABLES
from tunestar.session import scratch_path
from tunestar.sources import loaders, tables
from tunestar.sources.json_objects import json_paths


def _star_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return tables.play_log(spark, data_dir), tables.song_catalog(spark, data_dir)


def _fact(spark: SparkSession, data_dir: str) -> DataFrame:
    events, catalog = _star_inputs(spark, data_dir)
    return star.fact_rows(events, catalog)


# -- star tables -------------------------------------------------------------

def _inserted(spark: SparkSession, name: str, rows: DataFrame, id_column: str | None = None) -> DataFrame:
    """Append ``rows`` to a table of a fresh warehouse, which fails on a NULL in a required column; returns the table."""
    wh = pipeline.open_warehouse(spark, scratch_path(spark, "warehouse"))
    wh.append(name, rows, id_column)
    return wh.table(name)


def build_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    return _inserted(spark, "songplays", _fact(spark, data_dir), "songplay_id")


def build_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return _inserted(spark, "users", star.build_users(tables.play_log(spark, data_dir)))


def build_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    return _inserted(spark, "songs", star.build_songs(tables.song_catalog(spark, data_dir)))


def build_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    return _inserted(spark, "artists", star.build_artists(tables.song_catalog(spark, data_dir)))


def build_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the fact first: the time table is built from the stored one."""
    return _inserted(spark, "time", star.build_time(build_songplays(spark, data_dir)))


# -- reports -----------------------------------------------------------------

def top_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    catalog = tables.song_catalog(spark, data_dir)
    return reports.top_songs(_fact(spark, data_dir), star.build_songs(catalog), star.build_artists(catalog))


def usage_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    fact = _fact(spark, data_dir)
    return reports.usage_by_hour(fact, star.build_time(fact))


def engagement_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.engagement_by_level(_fact(spark, data_dir))


def top_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    catalog = tables.song_catalog(spark, data_dir)
    return reports.top_artists(_fact(spark, data_dir), star.build_songs(catalog), star.build_artists(catalog))


def top_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_locations(_fact(spark, data_dir))


def usage_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    fact = _fact(spark, data_dir)
    return reports.usage_by_period(fact, star.build_time(fact))


def plays_between(spark: SparkSession, data_dir: str) -> DataFrame:
    events, catalog = _star_inputs(spark, data_dir)
    return reports.plays_between(events, catalog)


def hour_weekday_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.hour_weekday_heatmap(_fact(spark, data_dir))


def catalog_match(spark: SparkSession, data_dir: str) -> DataFrame:
    events, catalog = _star_inputs(spark, data_dir)
    return reports.catalog_match(events, catalog)


def top_songs_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_songs_per_day(_fact(spark, data_dir))


def weekly_artist_rank_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.weekly_artist_rank_change(_fact(spark, data_dir))


def plays_by_artist_region(spark: SparkSession, data_dir: str) -> DataFrame:
    catalog = tables.song_catalog(spark, data_dir)
    return reports.plays_by_artist_region(_fact(spark, data_dir), star.build_artists(catalog))


# -- listener activity -------------------------------------------------------

def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.daily_active_users(tables.play_log(spark, data_dir))


def monthly_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.monthly_active_users(tables.play_log(spark, data_dir))


def listening_time_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.listening_time_per_user(tables.play_log(spark, data_dir))


def user_agent_platforms(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.user_agent_platforms(tables.play_log(spark, data_dir))


def error_rate_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.error_rate_by_hour(tables.play_log(spark, data_dir))


def location_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.location_trends(tables.play_log(spark, data_dir))


def new_listener_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.new_listener_daily(tables.play_log(spark, data_dir))


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.retention_cohorts(tables.play_log(spark, data_dir))


def churned_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.churned_users(tables.play_log(spark, data_dir))


def upgrade_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.upgrade_funnel(tables.play_log(spark, data_dir))


def late_event_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.late_event_report(tables.play_log(spark, data_dir))


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.session_summary(tables.play_log(spark, data_dir))


def sessionize_by_inactivity(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.sessionize_by_inactivity(tables.play_log(spark, data_dir))


def user_level_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.user_level_history(tables.play_log(spark, data_dir))


def skip_rate_by_song(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.skip_rate_by_song(tables.play_log(spark, data_dir))


def peak_concurrent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.peak_concurrent_sessions(tables.play_log(spark, data_dir))


def song_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.song_feedback(tables.play_log(spark, data_dir))


def weekly_listener_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.weekly_listener_features(tables.play_log(spark, data_dir))


# -- data quality ------------------------------------------------------------

def dedupe_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """De-duplicate the staged log and write it; returns the written table."""
    out = scratch_path(spark, "play_log_deduped")
    quality.dedupe_event_log(tables.play_log(spark, data_dir)).write.parquet(out)
    return spark.read.parquet(out)


def validate_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write breaking rows to a quarantine (with the rule name) and count them per rule."""
    events = tables.play_log(spark, data_dir)
    rules = quality.event_rules(events)
    _, violations = quality.validate_event_log(events)
    out = scratch_path(spark, "event_quarantine")
    violations.write.parquet(out)
    return quality.counts_from_violations(spark.read.parquet(out), list(rules))


def validate_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.validate_catalog(tables.song_catalog(spark, data_dir))


def artist_identity_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.artist_identity_conflicts(tables.song_catalog(spark, data_dir))


def song_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.song_id_conflicts(tables.song_catalog(spark, data_dir))


def _built_star(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    events, catalog = _star_inputs(spark, data_dir)
    fact = star.build_songplays(events, catalog)
    return {
        "songplays": fact,
        "users": star.build_users(events),
        "songs": star.build_songs(catalog),
        "artists": star.build_artists(catalog),
        "time": star.build_time(fact),
    }


def referential_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _built_star(spark, data_dir)
    return quality.referential_integrity_check(t["songplays"], t["users"], t["songs"], t["artists"], t["time"])


def audit_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.audit_duplicate_keys(_built_star(spark, data_dir))


def enforce_required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULLs in the required columns of what is bound for each star table; complete tables are inserted."""
    wh = pipeline.open_warehouse(spark, scratch_path(spark, "warehouse"))
    return pipeline.insert_complete(wh, _built_star(spark, data_dir))


def unmatched_play_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    events, catalog = _star_inputs(spark, data_dir)
    return quality.unmatched_play_reasons(events, catalog)


def catalog_match_by_reason_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    events, catalog = _star_inputs(spark, data_dir)
    return quality.catalog_match_by_reason_daily(events, catalog)


def artist_payout_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    return audience.artist_payout_shares(_fact(spark, data_dir))


def session_funnel_by_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    return audience.session_funnel_by_platform(tables.play_log(spark, data_dir))


def usage_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    return audience.usage_cube(_fact(spark, data_dir))


def load_unique_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """The star schema loaded with one row for each key, and each play with its names."""
    wh = pipeline.open_warehouse(spark, scratch_path(spark, "unique-star"))
    unique_star.load_unique_star(wh, *_star_inputs(spark, data_dir))
    return unique_star.play_details(wh)


def recover_quarantined_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log lines loaded, then the whole events in bad lines added to the staged log."""
    wh = pipeline.open_warehouse(spark, scratch_path(spark, "recovery"))
    pipeline.load_event_lines(wh, tables.log_lines(spark, data_dir))
    return recovery.recover_quarantined_lines(wh)


def discover_json_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paths and kinds of value in the raw log lines and catalog files."""
    lines = tables.log_lines(spark, data_dir).select(F.lit("log_lines").alias("source"), F.col("line").alias("text"))
    files = tables.catalog_files(spark, data_dir).select(F.lit("catalog_files").alias("source"), F.col("body").alias("text"))
    return json_paths(loaders.spread(lines).unionByName(loaders.spread(files)))


def canonical_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    return songs.canonical_songs(tables.song_catalog(spark, data_dir))


def recover_unmatched_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    return songs.recover_unmatched_songs(*_star_inputs(spark, data_dir))


# -- loading and the warehouse -------------------------------------------------

def load_event_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw event lines into a fresh warehouse; returns the staged good rows."""
    wh = pipeline.open_warehouse(spark, scratch_path(spark, "warehouse"))
    pipeline.load_event_lines(wh, tables.log_lines(spark, data_dir))
    return wh.table("staging_events")


def load_song_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw catalog files into a fresh warehouse; returns the staged good records."""
    wh = pipeline.open_warehouse(spark, scratch_path(spark, "warehouse"))
    pipeline.load_catalog_files(wh, tables.catalog_files(spark, data_dir))
    return wh.table("staging_songs")


def incremental_event_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the event lines twice incrementally; the second run finds no new file."""
    wh = pipeline.open_warehouse(spark, scratch_path(spark, "warehouse"))
    lines = tables.log_lines(spark, data_dir)
    pipeline.load_new_event_files(wh, lines, run="first")
    pipeline.load_new_event_files(wh, lines, run="second")
    return wh.table("staging_events").select(
        "src_file", "line_no", "ts", "userId", "sessionId", "page", "song", "artist", "length", "level"
    )


def populate_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill the five star tables of a fresh warehouse from the staged tables."""
    events, catalog = _star_inputs(spark, data_dir)
    wh = pipeline.open_warehouse(spark, scratch_path(spark, "warehouse"))
    return pipeline.populate_star(wh, events, catalog)


def row_count_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven table counts: the staged tables as given plus the star tables populate_star writes."""
    events, catalog = _star_inputs(spark, data_dir)
    wh = pipeline.open_warehouse(spark, scratch_path(spark, "warehouse"))
    star_counts = pipeline.populate_star(wh, events, catalog).select("table_name", "row_count")
    staged = events.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit("staging_events").alias("table_name"), "row_count"
    ).unionByName(
        catalog.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit("staging_songs").alias("table_name"), "row_count"
        )
    )
    return staged.unionByName(star_counts)


def _fill_staging(wh: Warehouse, events: DataFrame, catalog: DataFrame) -> None:
    """Take the staged inputs over into the warehouse's own staging tables."""
    wh.append("staging_events", events.withColumn("line_no", F.lit(None).cast("int")))
    wh.append("staging_songs", catalog.withColumnRenamed("src_file", "path"))


# -- keeping a loaded warehouse current ------------------------------------------

#: Folders of catalog files that arrive after the others, by the letter after song_data/.
LATE_FOLDERS = "^song_data/[A-F]"


def rematch_late_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact from a first delivery of the catalog, then correct it with a second; rows per day before and after."""
    events, catalog = _star_inputs(spark, data_dir)
    late = F.coalesce(F.col("src_file").rlike(LATE_FOLDERS), F.lit(False))
    known, arrived = catalog.where(~late), catalog.where(late)
    wh = pipeline.open_warehouse(spark, scratch_path(spark, "warehouse"))
    wh.append("songplays", star.fact_rows(events, known), "songplay_id")
    before = late_catalog.rows_by_day(wh.table("songplays"), "before")
    late_catalog.rematch_plays(wh, events, known, arrived)
    return before.join(late_catalog.rows_by_day(wh.table("songplays"), "after"), "day")


def refresh_daily_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the daily usage of the staged log, then add a newer batch of raw lines to it, twice; the second time changes nothing."""
    usage = daily_usage.open_usage(spark, scratch_path(spark, "usage"))
    daily_usage.add_events(usage, tables.play_log(spark, data_dir), "staged log")
    lines = loaders.good_events(loaders.parse_event_lines(tables.log_lines(spark, data_dir)))
    daily_usage.add_events(usage, lines, "raw lines")
    return daily_usage.add_events(usage, lines, "raw lines").drop("changed_by")


def erase_listeners(spark: SparkSession, data_dir: str, listeners: DataFrame | None = None) -> DataFrame:
    """Fill a warehouse, then erase ``listeners`` (``user_id``) from it; by default those who cancelled."""
    events, catalog = _star_inputs(spark, data_dir)
    wh = Warehouse(spark, scratch_path(spark, "warehouse"), {**WAREHOUSE_TABLES, **LOAD_TABLES, "user_snapshot": USERS_CURRENT})
    _fill_staging(wh, events, catalog)
    wh.append("user_snapshot", tables.user_snapshot(spark, data_dir))
    pipeline.populate_star(wh, events, catalog)
    counts, _ = erasure.erase_listeners(wh, erasure.cancelled_listeners(events) if listeners is None else listeners)
    return counts


def reconcile_event_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconcile.reconcile_event_files(tables.log_lines(spark, data_dir))


def rebuild_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the named tables, drop them, create them anew and load other files; rows by name after each step."""
    database, wh, _, before = _loaded_tables(spark, data_dir)
    published.drop_tables(wh, database)
    published.create_tables(wh, database)
    created = published.row_counts(spark, database)
    pipeline.load_event_lines(wh, tables.log_lines(spark, data_dir))
    pipeline.load_catalog_files(wh, tables.catalog_files(spark, data_dir))
    pipeline.populate_star(wh, wh.table("staging_events"), wh.table("staging_songs"))
    published.publish(wh, database)
    after = published.row_counts(spark, database)
    rows = [(name, before[name], created[name], after[name]) for name in WAREHOUSE_TABLES]
    return spark.createDataFrame(rows, "table_name string, rows_before bigint, rows_created bigint, rows_after bigint")


# -- layouts -------------------------------------------------------------------

def write_plays_sorted_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the fact range-clustered on start_time; returns plays per day read back."""
    stored = layouts.write_sorted(star.build_songplays(*_star_inputs(spark, data_dir)), scratch_path(spark, "songplays_sorted"), "start_time")
    return stored.groupBy(F.to_date("start_time").alias("day")).agg(F.count(F.lit(1)).alias("plays"))


def write_plays_bucketed(spark: SparkSession, data_dir: str, buckets: int = 64) -> DataFrame:
    """Store fact and time bucketed on start_time; their join then needs no shuffle."""
    fact = star.build_songplays(*_star_inputs(spark, data_dir))
    stored = layouts.write_bucketed(
        spark, {"songplays": fact, "time": star.build_time(fact)}, "start_time", buckets,
        scratch_path(spark, "bucketed"),
    )
    joined = stored["songplays"].join(stored["time"], "start_time")
    return joined.groupBy("hour").agg(F.count(F.lit(1)).alias("plays"))


def write_star_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the five star tables as partitioned Parquet folders; rows per folder."""
    return layouts.star_partitioned(_built_star(spark, data_dir), scratch_path(spark, "star"))


def reload_day(spark: SparkSession, data_dir: str, day: dt.date = dt.date(2026, 12, 31)) -> DataFrame:
    """Store the fact by day, then rebuild one day twice; returns plays per day."""
    events, catalog = _star_inputs(spark, data_dir)
    path = scratch_path(spark, "songplays_by_day")
    layouts.write_fact_by_day(star.build_songplays(events, catalog), path)
    layouts.reload_day(events, catalog, path, day)
    stored = layouts.reload_day(events, catalog, path, day)
    return stored.groupBy("day").agg(F.count(F.lit(1)).alias("plays"))


# -- dimensions ----------------------------------------------------------------

def upsert_user_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge plays into the earlier listener dimension, twice; the rerun changes nothing."""
    events = tables.play_log(spark, data_dir)
    first = scratch_path(spark, "users_v1")
    dimensions.upsert_users(tables.user_snapshot(spark, data_dir), events).write.parquet(first)
    second = scratch_path(spark, "users_v2")
    dimensions.upsert_users(spark.read.parquet(first), events).write.parquet(second)
    return spark.read.parquet(second)


def merge_catalog_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply delivered catalog files to the song dimension, twice; the rerun changes nothing."""
    delivered = loaders.good_songs(loaders.parse_catalog_files(tables.catalog_files(spark, data_dir)))
    first = scratch_path(spark, "songs_v1")
    dimensions.merge_songs(star.build_songs(tables.song_catalog(spark, data_dir)), delivered).write.parquet(first)
    second = scratch_path(spark, "songs_v2")
    dimensions.merge_songs(spark.read.parquet(first), delivered).write.parquet(second)
    return spark.read.parquet(second)


# -- approximate aggregates ----------------------------------------------------

def approx_daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return approximate.approx_daily_active_users(tables.play_log(spark, data_dir))


def approx_listeners_per_song(spark: SparkSession, data_dir: str) -> DataFrame:
    return approximate.approx_listeners_per_song(_fact(spark, data_dir))


def approx_heavy_hitter_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    return approximate.heavy_hitter_songs(_fact(spark, data_dir))


def approx_session_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approximate.session_length_quantiles(tables.play_log(spark, data_dir))


# -- co-listening ----------------------------------------------------------------

def artist_co_listen_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return graphs.artist_co_listen_rank(_fact(spark, data_dir))


def song_co_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    return graphs.song_co_plays(_fact(spark, data_dir))


def similar_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    return similarity.similar_listeners(_fact(spark, data_dir))


# -- learned models --------------------------------------------------------------

def churn_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.churn_prediction(tables.play_log(spark, data_dir))


def listener_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.listener_segments(tables.play_log(spark, data_dir))


def level_upgrade_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.level_upgrade_prediction(tables.play_log(spark, data_dir))


def song_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.song_recommendations(_fact(spark, data_dir), catalog=tables.song_catalog(spark, data_dir))


# -- building blocks ---------------------------------------------------------------

EVENT_PATHS = [f"$['{name}']" for name in loaders.EVENT_COLUMNS]


def load_json_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event lines loaded through an explicit JSON path per column (the nth path fills the nth column)."""
    parsed = loaders.parse_event_lines(tables.log_lines(spark, data_dir), paths=EVENT_PATHS)
    return loaders.good_events(parsed)


def load_json_auto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog files loaded by matching keys to column names."""
    return loaders.good_songs(loaders.parse_catalog_files(tables.catalog_files(spark, data_dir)))


def _loaded_tables(spark: SparkSession, data_dir: str) -> tuple[str, Warehouse, dict, dict]:
    """Create the seven named tables, then load them from the staged inputs.

    Returns the database, the warehouse and the row counts after creation and after the load.
    """
    events, catalog = _star_inputs(spark, data_dir)
    wh = pipeline.open_warehouse(spark, scratch_path(spark, "warehouse"))
    database = f"tunestar_{uuid.uuid4().hex[:12]}"
    published.create_tables(wh, database)
    created = published.row_counts(spark, database)
    _fill_staging(wh, events, catalog)
    pipeline.populate_star(wh, wh.table("staging_events"), wh.table("staging_songs"))
    published.publish(wh, database)
    return database, wh, created, published.row_counts(spark, database)


def create_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the seven tables in Spark's catalog and load them: rows of each when created and when loaded."""
    _, _, created, loaded = _loaded_tables(spark, data_dir)
    rows = [(name, created[name], loaded[name]) for name in loaded]
    return spark.createDataFrame(rows, "table_name string, created_rows bigint, loaded_rows bigint")


def drop_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the seven tables, then drop them: rows that each had, and whether it still exists."""
    database, wh, _, loaded = _loaded_tables(spark, data_dir)
    published.drop_tables(wh, database)
    rows = [(name, n, spark.catalog.tableExists(f"{database}.{name}")) for name, n in loaded.items()]
    return spark.createDataFrame(rows, "table_name string, dropped_rows bigint, exists boolean")


def warehouse_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the named tables once, run the standard reports on them and keep each report as a table."""
    database, *_ = _loaded_tables(spark, data_dir)
    return published.refresh_reports(spark, database)


def reset_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the seven named tables, then reset them: rows of each by name, all 0."""
    database, wh, _, _ = _loaded_tables(spark, data_dir)
    published.reset_tables(wh, database)
    return spark.createDataFrame(list(published.row_counts(spark, database).items()), "table_name string, row_count bigint")


def insert_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the listener rows twice by position; the table holds both copies."""
    wh = pipeline.open_warehouse(spark, scratch_path(spark, "warehouse"))
    users = star.build_users(tables.play_log(spark, data_dir))
    wh.insert("users", users)
    wh.insert("users", users)
    return wh.table("users")


def assign_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact row count next to its count of distinct surrogate ids (equal: ids are unique)."""
    fact = build_songplays(spark, data_dir)
    return fact.agg(F.count(F.lit(1)).alias("row_count"), F.count_distinct("songplay_id").alias("distinct_ids"))


def enforce_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows passed through the required-column guard (a NULL would fail the job)."""
    return enforce_required(_fact(spark, data_dir), "songplays")


def load_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load event lines, then catalog files, into a fresh warehouse's staging tables."""
    wh = pipeline.open_warehouse(spark, scratch_path(spark, "warehouse"))
    pipeline.load_event_lines(wh, tables.log_lines(spark, data_dir))
    pipeline.load_catalog_files(wh, tables.catalog_files(spark, data_dir))
    return wh.row_counts(pipeline.LOAD_STEPS)


def _events_block(fn):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return fn(tables.play_log(spark, data_dir))
    job.__doc__ = fn.__doc__
    return job


def _fact_block(fn):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return fn(_fact(spark, data_dir))
    job.__doc__ = fn.__doc__
    return job


project_rename = _events_block(blocks.project_rename)
filter_plays = _events_block(blocks.filter_plays)
distinct_rows = _events_block(blocks.distinct_rows)
count_rows = _events_block(blocks.count_rows)
group_count = _events_block(blocks.group_count)
count_distinct = _events_block(blocks.count_distinct)
group_avg = _events_block(blocks.group_avg)
epoch_ms_to_timestamp = _events_block(blocks.epoch_ms_to_timestamp)
multi_count_distinct = _fact_block(blocks.multi_count_distinct)
conditional_rate = _fact_block(blocks.conditional_rate)
having_filter = _fact_block(blocks.having_filter)
order_by = _fact_block(blocks.order_by)
top_k = _fact_block(blocks.top_k)
float_ratio = _fact_block(blocks.float_ratio)
round_value = _fact_block(blocks.round_value)
case_when = _fact_block(blocks.case_when)


def filter_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    return blocks.filter_not_null(tables.song_catalog(spark, data_dir))


def join_left_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    events, catalog = _star_inputs(spark, data_dir)
    return blocks.join_left_catalog(events, catalog)


def join_star_broadcast(spark: SparkSession, data_dir: str) -> DataFrame:
    catalog = tables.song_catalog(spark, data_dir)
    return blocks.join_star(_fact(spark, data_dir), star.build_songs(catalog), star.build_artists(catalog))


def join_time(spark: SparkSession, data_dir: str) -> DataFrame:
    fact = _fact(spark, data_dir)
    return blocks.join_time(fact, star.build_time(fact))


def _part_job(part: str):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return blocks.extract_part(tables.play_log(spark, data_dir), part)
    job.__doc__ = f"Each distinct play second with its UTC {part}."
    return job


extract_hour = _part_job("hour")
extract_day = _part_job("day")
extract_week = _part_job("week")
extract_month = _part_job("month")
extract_year = _part_job("year")
extract_weekday = _part_job("weekday")
