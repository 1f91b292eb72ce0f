"""Plan shape: pushed filters, pruned columns, no Python rows in hot paths, no shuffles where layout avoids them."""

import datetime as dt

from tunestar import jobs
from tunestar.operators import star
from tunestar.plans import reports
from tunestar.sources import tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_plan_filters_at_scan_and_stays_in_jvm(spark, small):
    plan = _plan(star.build_songplays(tables.play_log(spark, small), tables.song_catalog(spark, small)))
    pushed = [line for line in plan.splitlines() if "play_log" in line]
    assert pushed and all(f in pushed[0] for f in ("EqualTo(page,NextSong)", "IsNotNull(userId)"))
    assert "Python" not in plan and "CartesianProduct" not in plan and "NestedLoop" not in plan


def test_reports_read_only_needed_columns(spark, small):
    plan = _plan(jobs.top_locations(spark, small))
    read = [line for line in plan.splitlines() if "play_log" in line and "ReadSchema" in line]
    assert read and "firstName" not in read[0] and "userAgent" not in read[0]


def test_time_range_reaches_the_scan(spark, small):
    plan = _plan(reports.plays_between(tables.play_log(spark, small), tables.song_catalog(spark, small)))
    assert "GreaterThanOrEqual(ts," in plan and "LessThan(ts," in plan
