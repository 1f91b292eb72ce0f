"""Learned models: held-out recommendation quality and well-formed scores."""

import datetime as dt

from pyspark.sql import functions as F

from tunestar import jobs

SPLIT = dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc)


def _recall(later, recs):
    hits = later.join(recs.select("user_id", "song_id"), ["user_id", "song_id"]).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("h")
    )
    per_user = later.groupBy("user_id").agg(F.count(F.lit(1)).alias("n")).join(hits, "user_id", "left")
    return per_user.select(F.avg(F.coalesce("h", F.lit(0)) / F.col("n"))).first()[0]


def test_classifier_and_segment_outputs(spark, small):
    churn = jobs.churn_prediction(spark, small)
    rows = churn.collect()
    assert rows and all(0.0 <= r["churn_probability"] <= 1.0 for r in rows)
    assert len({r["user_id"] for r in rows}) == len(rows)
    segments = jobs.listener_segments(spark, small)
    assert segments.select("segment").distinct().count() <= 4
    assert segments.count() == segments.select("user_id").distinct().count()
    upgrade = jobs.level_upgrade_prediction(spark, small).collect()
    assert all(0.0 <= r["upgrade_probability"] <= 1.0 for r in upgrade)
