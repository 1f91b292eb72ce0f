"""Stored layouts read back to the rows they were built from; reloads and merges are idempotent."""

import datetime as dt

from pyspark.sql import functions as F

from tunestar import jobs
from tunestar.sources import loaders, tables


def _daily(df):
    return sorted(tuple(r) for r in df.groupBy(F.to_date("start_time").alias("d")).count().collect())


def test_partitioned_star_folders_hold_every_row(spark, small):
    counts = {}
    for r in jobs.write_star_partitioned(spark, small).collect():
        counts[r["table_name"]] = counts.get(r["table_name"], 0) + r["row_count"]
        if r["table_name"] in ("songplays", "time"):
            assert r["partition"].startswith("year=") and "/month=" in r["partition"]
        if r["table_name"] in ("users", "artists"):
            assert r["partition"] == ""
    built = jobs._built_star(spark, small)
    assert counts == {name: df.count() for name, df in built.items()}
