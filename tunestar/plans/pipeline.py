"""The load pipeline: raw JSON to staging, staging to the star schema.

Steps run in order: load events, load the catalog, then insert songplays,
users, songs, artists and time.  Every step is
one atomic commit in the :class:`~tunestar.plans.warehouse.Warehouse`, named
by run and step, so a run that stopped can be started again with the same
run name and continues after its last committed step.  Inserts only append:
running the pipeline twice without a reset doubles staging and re-joins the
doubled staging.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark import StorageLevel

from tunestar.operators import star
from tunestar.plans import quality
from tunestar.plans.warehouse import Batch, Warehouse
from tunestar.schemas import LOAD_TABLES, STAR_TABLES, WAREHOUSE_TABLES
from tunestar.sources import loaders
from tunestar.sources.json_records import fail_on_bad

SEVEN_TABLES = tuple(WAREHOUSE_TABLES)
LOAD_STEPS = ("staging_events", "staging_songs")
STEPS = LOAD_STEPS + STAR_TABLES


class StopRequested(RuntimeError):
    """Raised when a run was asked to stop after a given step."""


def open_warehouse(spark: SparkSession, root: str) -> Warehouse:
    return Warehouse(spark, root, {**WAREHOUSE_TABLES, **LOAD_TABLES})


def reset_warehouse(wh: Warehouse) -> DataFrame:
    """Leave the seven warehouse tables (and the loader bookkeeping) empty."""
    wh.reset()
    return wh.row_counts(SEVEN_TABLES)


# -- loading raw JSON ---------------------------------------------------------

def load_event_lines(
    wh: Warehouse, lines: DataFrame, strict: bool = False, run: str | None = None, step: str | None = None,
    paths: list[str] | None = None,
) -> list[Batch]:
    """Append good event lines to staging_events and bad ones to event_quarantine.

    With ``strict`` any bad line fails the load inside its own write and
    nothing is committed.  ``paths`` gives the JSON path of each event column, in order.
    """
    parsed = loaders.parse_event_lines(lines, paths)
    if strict:
        batches = [wh.write_batch("staging_events", loaders.good_events(fail_on_bad(parsed, "event line")))]
    else:
        parsed = loaders.to_keep(parsed, "line").persist(StorageLevel.MEMORY_AND_DISK)
        try:
            batches = [
                wh.write_batch("staging_events", loaders.good_events(parsed)),
                wh.write_batch("event_quarantine", loaders.bad_events(parsed)),
            ]
        finally:
            parsed.unpersist()
    wh.commit(batches, run, step)
    return batches


def load_catalog_files(
    wh: Warehouse, files: DataFrame, strict: bool = False, run: str | None = None, step: str | None = None
) -> list[Batch]:
    """Append good catalog records to staging_songs and bad files to song_quarantine."""
    parsed = loaders.parse_catalog_files(files)
    if strict:
        batches = [wh.write_batch("staging_songs", loaders.good_songs(fail_on_bad(parsed, "catalog file")))]
    else:
        parsed = loaders.to_keep(parsed, "body").persist(StorageLevel.MEMORY_AND_DISK)
        try:
            batches = [
                wh.write_batch("staging_songs", loaders.good_songs(parsed)),
                wh.write_batch("song_quarantine", loaders.bad_songs(parsed)),
            ]
        finally:
            parsed.unpersist()
    wh.commit(batches, run, step)
    return batches


def load_new_event_files(wh: Warehouse, lines: DataFrame, run: str | None = None) -> list[Batch]:
    """Load only lines of files (by src_file) never loaded before, recording the new files.

    Loaded file names are a small table; the anti-join against it is a
    broadcast when it is small and a shuffle join beyond that.
    """
    known = wh.table("loaded_files").select("src_file").distinct()
    new_lines = lines.join(known, "src_file", "left_anti")
    parsed = loaders.to_keep(loaders.parse_event_lines(new_lines), "line").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        batches = [
            wh.write_batch("staging_events", loaders.good_events(parsed)),
            wh.write_batch("event_quarantine", loaders.bad_events(parsed)),
            wh.write_batch("loaded_files", new_lines.select("src_file").distinct()),
        ]
    finally:
        parsed.unpersist()
    wh.commit(batches, run, "incremental_events")
    return batches


# -- populating the star ------------------------------------------------------

def star_builders(wh: Warehouse, events: DataFrame, catalog: DataFrame) -> dict[str, Callable[[], DataFrame]]:
    """Rows each star insert appends, built lazily when the insert runs."""
    return {
        "songplays": lambda: star.fact_rows(events, catalog),
        "users": lambda: star.build_users(events),
        "songs": lambda: star.build_songs(catalog),
        "artists": lambda: star.build_artists(catalog),
        # time reads the whole songplays table, so it runs after songplays is committed.
        "time": lambda: star.build_time(wh.table("songplays")),
    }


def populate_star(
    wh: Warehouse,
    events: DataFrame,
    catalog: DataFrame,
    run: str | None = None,
    stop_after: str | None = None,
) -> DataFrame:
    """Insert songplays, users, songs, artists, time in order; each insert checks its
    required columns and a failure stops the run with earlier tables kept.

    Returns (table_name, rows_inserted, row_count) per star table.
    """
    done = wh.committed_steps(run) if run else set()
    inserted: dict[str, int] = {}
    builders = star_builders(wh, events, catalog)
    for table in STAR_TABLES:
        if table in done:
            continue
        batch = wh.write_batch(table, builders[table](), "songplay_id" if table == "songplays" else None)
        wh.commit([batch], run, table)
        inserted[table] = batch.rows
        if stop_after == table:
            raise StopRequested(table)
    return wh.spark.createDataFrame(
        [(t, inserted.get(t, 0), wh.row_count(t)) for t in STAR_TABLES],
        "table_name string, rows_inserted bigint, row_count bigint",
    )


def insert_complete(wh: Warehouse, builds: dict[str, DataFrame]) -> DataFrame:
    """Insert each star table's rows unless a required column holds NULL; such a table is not written at all.

    Returns (table_name, column_name, null_rows) for every required column.
    """
    counts = quality.required_null_counts(builds).collect()
    broken = {r["table_name"] for r in counts if r["null_rows"]}
    for name, rows in builds.items():
        if name not in broken:
            wh.append(name, rows, "songplay_id" if name == "songplays" else None)
    return wh.spark.createDataFrame(counts, "table_name string, column_name string, null_rows bigint")


def row_count_summary(wh: Warehouse) -> DataFrame:
    """Row counts of the seven warehouse tables, repeated rows included."""
    return wh.row_counts(SEVEN_TABLES)


def run_etl(
    spark: SparkSession,
    log_folder: str,
    song_folder: str,
    warehouse_root: str,
    run: str | None = None,
    strict: bool = False,
    stop_after: str | None = None,
    event_paths: list[str] | None = None,
    packed_songs: bool = False,
) -> DataFrame:
    """The whole load: event log files, then catalog files, then the five star inserts.

    Bad lines and files are quarantined (or, with ``strict``, fail their load).
    The first failure stops the run and is raised; committed steps stay.  Run
    again with the same ``run`` name to resume after the last committed step;
    without a name every run is a new one and appends.  ``event_paths`` gives the
    JSON path of each event column, in order, for logs of another shape.  With ``packed_songs``
    the catalog files come packed (see :func:`~tunestar.sources.loaders.read_catalog_files`).
    Returns the seven table row counts.
    """
    wh = open_warehouse(spark, warehouse_root)
    run = run or uuid.uuid4().hex
    done = wh.committed_steps(run)
    if "staging_events" not in done:
        load_event_lines(wh, loaders.read_log_lines(spark, log_folder), strict, run, "staging_events", event_paths)
        if stop_after == "staging_events":
            raise StopRequested("staging_events")
    if "staging_songs" not in done:
        load_catalog_files(wh, loaders.read_catalog_files(spark, song_folder, packed_songs), strict, run, "staging_songs")
        if stop_after == "staging_songs":
            raise StopRequested("staging_songs")
    populate_star(wh, wh.table("staging_events"), wh.table("staging_songs"), run, stop_after)
    return row_count_summary(wh)


def _read_json(spark: SparkSession, path: str) -> dict:
    return json.loads(spark.read.text(path, wholetext=True).first()[0])


def run_etl_from_config(spark: SparkSession, config: str, warehouse_root: str, run: str | None = None) -> DataFrame:
    """:func:`run_etl` with its inputs named by a JSON file.

    The file holds ``log_data`` and ``song_data`` (folders) and ``log_jsonpaths``, a JSON file whose list
    ``jsonpaths`` has the path of each event column, in order.  ``song_data_packed`` may be set to true.  A list of another length fails the run
    before anything is written.
    """
    settings = _read_json(spark, config)
    paths = _read_json(spark, settings["log_jsonpaths"])["jsonpaths"]
    if len(paths) != len(loaders.EVENT_COLUMNS):
        raise ValueError(f"{len(paths)} JSON paths for {len(loaders.EVENT_COLUMNS)} event columns")
    return run_etl(spark, settings["log_data"], settings["song_data"], warehouse_root, run, event_paths=paths, packed_songs=settings.get("song_data_packed", False))
