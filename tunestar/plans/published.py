"""The warehouse's tables in Spark's catalog, so that analysts query them by name.

Each table is partitioned by ``batch``, the folder that one insert wrote.  A batch is
a partition of its table once its insert is committed, and none after a reset.  The
tables are external: dropping one removes its name and empties it in the warehouse, so
that a table created anew starts without rows.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunestar.plans import reports
from tunestar.plans.warehouse import Warehouse
from tunestar.schemas import WAREHOUSE_TABLES
from tunestar.session import scratch_path


def create_tables(wh: Warehouse, database: str) -> None:
    """Create the warehouse's seven tables in ``database``, with no rows, where they don't exist yet."""
    wh.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{wh.root}/_database'")
    for name, schema in WAREHOUSE_TABLES.items():
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
        wh.spark.sql(
            f"CREATE TABLE IF NOT EXISTS `{database}`.`{name}` ({columns}, batch string) "
            f"USING parquet PARTITIONED BY (batch) LOCATION '{wh.root}/{name}'"
        )


def drop_tables(wh: Warehouse, database: str) -> None:
    """Drop the seven tables, if they exist, with all their rows."""
    for name in WAREHOUSE_TABLES:
        wh.spark.sql(f"DROP TABLE IF EXISTS `{database}`.`{name}`")
    wh.reset()


def reset_tables(wh: Warehouse, database: str) -> None:
    """Empty the seven tables, also for those who query them by name."""
    wh.reset()
    publish(wh, database)


def publish(wh: Warehouse, database: str) -> None:
    """Make the named tables show what is committed to the warehouse now."""
    create_tables(wh, database)
    for name in WAREHOUSE_TABLES:
        table = f"`{database}`.`{name}`"
        live = set(wh.batches(name))
        shown = {row[0].removeprefix("batch=") for row in wh.spark.sql(f"SHOW PARTITIONS {table}").collect()}
        for change, batches in (("ADD", live - shown), ("DROP", shown - live)):
            parts = [f"PARTITION (batch='{b}')" for b in sorted(batches)]
            if parts:
                wh.spark.sql(f"ALTER TABLE {table} {change} {(' ' if change == 'ADD' else ', ').join(parts)}")


def row_counts(spark: SparkSession, database: str) -> dict[str, int | None]:
    """Rows of each named table; None for a table that doesn't exist."""
    names = [f"{database}.{name}" for name in WAREHOUSE_TABLES]
    return {n.split(".")[1]: spark.table(n).count() if spark.catalog.tableExists(n) else None for n in names}


@dataclass(frozen=True)
class Report:
    build: Callable[..., DataFrame]
    tables: tuple[str, ...]
    label: str
    plays: str
    order: tuple[Column | str, ...]


def analyst_reports() -> dict[str, Report]:
    """The standard reports: the tables that they read, and their order."""
    most = F.col("total_plays").desc()
    return {
        "top_songs": Report(
            reports.top_songs, ("songplays", "songs", "artists"), "title", "play_count",
            (F.col("play_count").desc(), "title", "artist_name", "avg_duration_seconds"),
        ),
        "usage_by_hour": Report(reports.usage_by_hour, ("songplays", "time"), "hour", "total_plays", ("hour",)),
        "engagement_by_level": Report(
            reports.engagement_by_level, ("songplays",), "level", "total_plays", (F.col("level").asc_nulls_last(),)
        ),
        "top_artists": Report(
            reports.top_artists, ("songplays", "songs", "artists"), "artist_name", "total_plays", (most, "artist_name")
        ),
        "top_locations": Report(reports.top_locations, ("songplays",), "location", "total_plays", (most, "location")),
    }


def refresh_reports(spark: SparkSession, database: str) -> DataFrame:
    """Run the standard reports on the named tables and keep each as a table of its own name.

    Earlier report tables are replaced.  Returns ``report``, ``position`` (from 1, in
    the report's order), ``label`` and ``plays``, one row for each row of a report.
    """
    out = None
    for name, report in analyst_reports().items():
        rows = report.build(*[spark.table(f"{database}.{t}").drop("batch") for t in report.tables])
        spark.sql(f"DROP TABLE IF EXISTS `{database}`.`{name}`")
        rows.write.option("path", scratch_path(spark, name)).saveAsTable(f"{database}.{name}")
        # A report has a few dozen rows at most, so one task can number them.
        position = F.row_number().over(Window.orderBy(*report.order))
        lines = spark.table(f"{database}.{name}").select(
            F.lit(name).alias("report"), position.alias("position"),
            F.col(report.label).cast("string").alias("label"), F.col(report.plays).alias("plays"),
        )
        out = lines if out is None else out.unionByName(lines)
    return out
