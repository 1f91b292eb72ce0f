"""The corpus jobs on the small tables, and the learned classifier on documents it has not seen."""

import os

import pytest

import corpus_pipeline
from tests.llm.data import words
from tunestar.llm import jobs


def test_classifier_on_unseen_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    scored = [r for r in jobs.quality_scores(spark, folder).collect() if r.held_out and r.doc_id in labels]
    bad = [r.predicted for r in scored if labels[r.doc_id] == 0]
    good = [r.predicted for r in scored if labels[r.doc_id] == 1]
    assert sum(good) >= 0.9 * len(good) and sum(bad) <= 0.25 * len(bad)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_pipeline_keeps_columns_and_encodes(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    docs = spark.read.parquet(f"{path}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, path)
        assert left.columns == docs.columns
    out = corpus_pipeline.run(spark, path)
    assert 0 < out.count() <= docs.count() and out.where("size(ids) = 0").count() == 0


def test_later_copy_leaves_no_short_lines_behind(spark, data_root):
    text = "A line of more than five words.\nHaanth.\n\nAnother line of more than five words."
    docs = spark.createDataFrame([(1, text), (2, text)], "doc_id long, text string")
    assert [tuple(r) for r in corpus_pipeline.drop_repeated_lines(spark, docs, data_root).collect()] == [(1, text)]


def test_near_copy_leaves_no_fragment_behind(spark, data_root):
    lines = [" ".join(words(12, k)) for k in range(15)]
    edited = [*lines[:7], " ".join(words(12, 99)), *lines[8:]]
    other = [*lines[:7], *(" ".join(words(12, 200 + k)) for k in range(8))]
    docs = spark.createDataFrame([(i, "\n".join(x)) for i, x in enumerate((lines, edited, other))], "doc_id long, text string")
    left = {r.doc_id: r.text for r in corpus_pipeline.drop_repeated_lines(spark, docs, data_root).collect()}
    assert left == {0: "\n".join(lines), 2: "\n".join(other[7:])}
