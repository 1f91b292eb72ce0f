"""The JSON loaders: type rules, framing, and agreement with a plain-Python parser."""

import itertools
import json
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType

from tunestar.schemas import CATALOG_FIELDS, EVENT_FIELDS
from tunestar.sources import loaders, tables
from tunestar.sources.json_records import _plain_record, parse_json_records


def _events(spark, *lines):
    return spark.createDataFrame([("f.json", i, line) for i, line in enumerate(lines)], "src_file string, line_no int, line string")


def _one(spark, line, column):
    rows = loaders.parse_event_lines(_events(spark, line)).collect()
    assert len(rows) == 1
    return rows[0][column], rows[0]["_reason"]


BASE = '"ts": 1, "page": "Home"'


@pytest.mark.parametrize(
    "body, expected",
    [
        ('"userId": "39"', 39),
        ('"userId": ""', None),
        ('"userId": null', None),
        ("", None),
        ('"userId": 39.0', 39),
    ],
)
def test_integer_values(spark, body, expected):
    line = "{" + BASE + (", " + body if body else "") + "}"
    value, reason = _one(spark, line, "userId")
    assert (value, reason) == (expected, None)


@pytest.mark.parametrize("body", ['"userId": "abc"', '"userId": 3.5', '"userId": true', '"userId": 99999999999999999999999'])
def test_bad_integers_are_quarantined(spark, body):
    value, reason = _one(spark, "{" + BASE + ", " + body + "}", "userId")
    assert value is None and reason == "bad_userId"


def test_strings_verbatim_and_empty_location_kept(spark):
    line = '{' + BASE + ', "location": "", "artist": "Caf\\u00e9 ", "registration": 1540919166796.0}'
    row = loaders.parse_event_lines(_events(spark, line)).collect()[0]
    assert row["location"] == "" and row["artist"] == "Café " and row["registration"] == 1540919166796
    assert row["_reason"] is None


@pytest.mark.parametrize(
    "line, reason",
    [
        ("{bad", "invalid_json"),
        ('{"ts": 1, "page": "A"}{"ts": 2, "page": "B"}', "invalid_json"),
        ('[{"ts": 1, "page": "A"}]', "not_one_object"),
        ('{"page": "A"}', "missing_ts"),
        ('{"ts": 1, "page": 5}', "bad_page"),
    ],
)
def test_framing_and_required_keys(spark, line, reason):
    assert _one(spark, line, "ts")[1] == reason


def test_blank_lines_skipped_and_unknown_keys_ignored(spark):
    rows = loaders.parse_event_lines(_events(spark, "", "   ", '{"ts": 1, "page": "A", "extra": [1]}')).collect()
    assert len(rows) == 1 and rows[0]["_reason"] is None


def test_json_path_list(spark):
    df = spark.createDataFrame([('{"a": {"b": [4, 5]}}',)], "t string")
    from pyspark.sql.types import LongType

    row = parse_json_records(df, "t", [("x", LongType())], paths=["$['a']['b'][1]"]).collect()[0]
    assert row["x"] == 5
    with pytest.raises(ValueError):
        parse_json_records(df, "t", [("x", LongType())], paths=["$.a", "$.b"])


def test_catalog_key_case_and_incomplete_records(spark):
    files = spark.createDataFrame(
        [
            ("p1", '{"Title": "x", "song_id": "SO1", "artist_id": "AR1", "artist_name": "n"}'),
            ("p2", '{\n  "title": "x",\n  "song_id": "SO1",\n  "artist_id": "AR1",\n  "artist_name": "n"\n}'),
            ("p3", '{"artist_id": "AR1"}'),
            ("p4", ""),
        ],
        "path string, body string",
    )
    got = {r["path"]: r["_reason"] for r in loaders.parse_catalog_files(files).collect()}
    assert got == {
        "p1": "song_without_title_or_artist",
        "p2": None,
        "p3": "artist_without_name",
        "p4": "not_one_object",
    }


# -- a plain-Python reading of the same rules, applied to the given tables ----------

_INT = re.compile(r"^-?\d+(\.0*)?$")


def _py_value(value, kind):
    """(value, ok) under the loader rules; kind is one of str, int, float."""
    if value is None:
        return None, True
    if kind is str:
        return (value, True) if isinstance(value, str) else (None, False)
    if isinstance(value, bool) or isinstance(value, (dict, list)):
        return None, False
    if isinstance(value, str):
        if value == "":
            return None, True
        text = value.strip()
    else:
        text = repr(value) if isinstance(value, float) else str(value)
    if kind is int:
        try:
            number = float(text) if not _INT.match(text) else int(text.split(".")[0])
        except ValueError:
            return None, False
        if isinstance(number, float):
            if not number.is_integer():
                return None, False
            number = int(number)
        return (number, True) if -(2**63) <= number < 2**63 else (None, False)
    try:
        return float(text), True
    except ValueError:
        return None, False


def _py_parse(text, fields, required=()):
    try:
        obj = json.loads("[" + text + "]")
    except ValueError:
        return None
    if len(obj) != 1 or not isinstance(obj[0], dict):
        return None
    out = {}
    for name, kind in fields:
        value, ok = _py_value(obj[0].get(name), kind)
        if not ok:
            return None
        out[name] = value
    if any(out[n] is None for n in required):
        return None
    return out


def _kinds(fields):
    from pyspark.sql.types import DoubleType, StringType

    return [(n, str if isinstance(t, StringType) else float if isinstance(t, DoubleType) else int) for n, t in fields]


@pytest.mark.parametrize("which", ["small", "odd"])
def test_event_lines_match_python_reading(spark, request, which):
    folder = request.getfixturevalue(which)
    lines = tables.log_lines(spark, folder).collect()
    kinds = _kinds(EVENT_FIELDS)
    expected = {}
    for r in lines:
        if r["line"].strip() == "":
            continue
        expected[(r["src_file"], r["line_no"])] = _py_parse(r["line"], kinds, ("ts", "page"))
    parsed = loaders.parse_event_lines(tables.log_lines(spark, folder)).collect()
    got = {(r["src_file"], r["line_no"]): None if r["_reason"] else {n: r[n] for n, _ in kinds} for r in parsed}
    assert got.keys() == expected.keys()
    mismatched = [k for k in got if got[k] != expected[k]]
    assert not mismatched, mismatched[:3]


@pytest.mark.parametrize("which", ["small", "odd"])
def test_catalog_files_match_python_reading(spark, request, which):
    folder = request.getfixturevalue(which)
    kinds = _kinds(CATALOG_FIELDS)
    expected = []
    for r in tables.catalog_files(spark, folder).collect():
        rec = _py_parse(r["body"], kinds)
        if rec and rec["song_id"] is not None and (rec["title"] is None or rec["artist_id"] is None):
            rec = None
        if rec and rec["artist_id"] is not None and rec["artist_name"] is None:
            rec = None
        expected.append((r["path"], None if rec is None else tuple(rec[n] for n, _ in kinds)))
    parsed = loaders.parse_catalog_files(tables.catalog_files(spark, folder)).collect()
    got = [(r["path"], None if r["_reason"] else tuple(r[n] for n, _ in kinds)) for r in parsed]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


@pytest.mark.parametrize("value", ["5.0000000001", '"5.0000000001"', '"12d"', '"NaN"', '"Infinity"', "5.00000000000000000001"])
def test_fractions_and_names_are_no_integers(spark, value):
    assert _one(spark, f'{{{BASE}, "userId": {value}}}', "userId") == (None, "bad_userId")


@pytest.mark.parametrize("value", ['"12d"', '"NaN"', '"Infinity"'])
def test_names_are_no_lengths(spark, value):
    assert _one(spark, f'{{{BASE}, "length": {value}}}', "length") == (None, "bad_length")


def test_packed_catalog_gives_the_rows_of_its_files(spark, tmp_path):
    bodies = {"a/1.json": '{\n  "song_id": "SO1"\n}', "b/2.json": "{bad"}
    for path, body in bodies.items():
        (tmp_path / "files" / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "files" / path).write_text(body)
    spark.createDataFrame([*bodies.items(), ("b/2.json", "{bad")], "path string, body string").write.parquet(f"{tmp_path}/packed/day=1")
    plain = loaders.read_catalog_files(spark, f"{tmp_path}/files").collect()
    packed = loaders.read_catalog_files(spark, f"{tmp_path}/packed", packed=True).collect()
    # One of the packed files was delivered twice.
    assert sorted(r.body for r in packed) == sorted([*(r.body for r in plain), "{bad"])
    assert all(any(r.path.endswith(p.path) and r.body == p.body for r in plain) for p in packed)


def test_each_value_is_typed_once(spark):
    """A type that is looked up again wherever the plan needs it made most of a load's time."""
    shown = "spark.sql.debug.maxToStringFields"
    before = spark.conf.get(shown)
    spark.conf.set(shown, "1000")
    try:
        plan = loaders.parse_event_lines(_events(spark, "{}"))._jdf.queryExecution().optimizedPlan().toString()
    finally:
        spark.conf.set(shown, before)
    assert plan.count("schemaOfVariant(") == len(EVENT_FIELDS) + 1


def test_plain_records_are_read_in_one_pass_like_all_others(spark):
    """The same made-up events with keys in column order, which is read as a whole, and in reverse."""
    fields = [("name", StringType()), ("n", IntegerType()), ("ts", LongType()), ("length", DoubleType())]
    texts = ['"caf\\u00e9 \\"x\\""', '""', "null"], ["7", "7.0", '"7"', '""'], ["1790000000000.0", "-0", '"12"'], ["0.1", "690.13121", "3"]
    events = [[f'"{name}": {value}' for (name, _), value in zip(fields, values)] for values in itertools.product(*texts)]
    plain, turned = (
        spark.createDataFrame([(i, "{" + ", ".join(e[::step]) + "}") for i, e in enumerate(events)], "i int, t string") for step in (1, -1)
    )
    pattern = _plain_record([f"$['{name}']" for name, _ in fields], ["string", "int", "bigint", "double"])[0]
    assert plain.where(F.col("t").rlike(pattern)).count() == len(events) and not turned.where(F.col("t").rlike(pattern)).count()
    got, expected = (sorted(parse_json_records(d, "t", fields).drop("t").collect(), key=lambda r: r.i) for d in (plain, turned))
    assert got == expected and not any(r._reason for r in got)


@pytest.mark.parametrize("text", ['{"a": 1, "a": 2}', '{"a": 1,}', '{"a": 1} {}', '{"a": 01}', '{"a": "x"}', '{"a": 1.5}', '{"a": 3000000000}'])
def test_bad_records_are_never_taken_for_plain_ones(spark, text):
    assert parse_json_records(spark.createDataFrame([(text,)], "t string"), "t", [("a", IntegerType())]).first()._reason
