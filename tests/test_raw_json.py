"""Events recovered from bad lines, paths found in raw files, and a load by configuration."""

import json

import pytest

from tests.helpers import rows_of
from tunestar.plans import pipeline, recovery
from tunestar.session import scratch_path
from tunestar.sources.json_objects import json_paths

GOOD = '{"ts": 5, "page": "Home", "song": "a } { b"}'
# Made-up lines, most of them broken on purpose.
LINES = [GOOD, GOOD + GOOD, f" {GOOD} \t{GOOD}{GOOD} ", GOOD + '{"ts": 5}', GOOD + "[1]", GOOD + "{", GOOD + ", " + GOOD, '{"ts": "x", "page": "Home"}', " "]


def test_whole_events_leave_the_quarantine(spark):
    wh = pipeline.open_warehouse(spark, scratch_path(spark, "t-recovery"))
    lines = [("f", i, line) for i, line in enumerate(LINES)] + [("g", 1, LINES[1])]
    pipeline.load_event_lines(wh, spark.createDataFrame(lines, "src_file string, line_no int, line string"))
    assert (wh.row_count("staging_events"), wh.row_count("event_quarantine")) == (1, 8)
    events = recovery.recover_quarantined_lines(wh)
    found = rows_of(events.select("src_file", "line_no", "object_no", "ts", "song").collect())
    assert found == [(f, i, k, 5, "a } { b") for f, i, k in [("f", 1, 0), ("f", 1, 1), ("f", 2, 0), ("f", 2, 1), ("f", 2, 2), ("g", 1, 0), ("g", 1, 1)]]
    for _ in range(2):
        assert wh.row_count("staging_events") == wh.table("staging_events").count() == 8
        assert sorted(r.line_no for r in wh.table("event_quarantine").collect()) == [3, 4, 5, 6, 7]
        assert recovery.recover_quarantined_lines(wh).count() == 0


def test_json_paths(spark):
    texts = ['{"a": 1, "A": "1", "b": {"c\\u0041": null, "d": [{"e": 1}]}}', ' {"a": true, "b": {}}\n', "", " \t", None, "{", "[1]", '{"a": NaN}', "{}{}", '{"\\ud800": 1e999}']
    got = json_paths(spark.createDataFrame([("s", t) for t in texts], "source string, text string")).collect()
    expected = {
        ("$", "object"): 3, ("$", "blank"): 3, ("$", "unreadable"): 4, ("$['a']", "number"): 1, ("$['a']", "boolean"): 1, ("$['A']", "string"): 1,
        ("$['b']", "object"): 2, ("$['b']['cA']", "null"): 1, ("$['b']['d']", "array"): 1, ("$['?']", "number"): 1,
    }
    assert {(r.path, r.value_type): r.records for r in got} == expected


def test_load_by_configuration(spark, tmp_path):
    columns = [name for name, _ in pipeline.loaders.EVENT_FIELDS]
    for folder, text in (("logs", f'{{"event": {GOOD}}}\n\n{{"event": {{}}}}'), ("songs", "{}")):
        (tmp_path / folder).mkdir()
        (tmp_path / folder / "1.json").write_text(text)
    config = {"log_data": str(tmp_path / "logs"), "song_data": str(tmp_path / "songs"), "log_jsonpaths": str(tmp_path / "paths.json")}
    (tmp_path / "config.json").write_text(json.dumps(config))
    (tmp_path / "paths.json").write_text(json.dumps({"jsonpaths": [f"$['event']['{c}']" for c in columns[1:]]}))
    root = scratch_path(spark, "t-config")
    with pytest.raises(ValueError, match="17 JSON paths"):
        pipeline.run_etl_from_config(spark, str(tmp_path / "config.json"), root)
    assert pipeline.open_warehouse(spark, root).row_count("event_quarantine") == 0
    (tmp_path / "paths.json").write_text(json.dumps({"jsonpaths": [f"$['event']['{c}']" for c in columns]}))
    counts = {r.table_name: r.row_count for r in pipeline.run_etl_from_config(spark, str(tmp_path / "config.json"), root).collect()}
    wh = pipeline.open_warehouse(spark, root)
    assert (counts["staging_events"], wh.row_count("event_quarantine")) == (1, 1)
    assert [(r.ts, r.page, r.song) for r in wh.table("staging_events").collect()] == [(5, "Home", "a } { b")]
