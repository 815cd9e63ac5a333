"""Texts that are almost, but not quite, what they should be. All are made up for the tests."""

import datetime as dt
import http.client

import pytest
from pyspark.sql import functions as F

from smogline.functions.jsonvalue import lax_long, parse_json, parse_json_array
from smogline.functions.timeparse import parse_instant
from smogline.operators.landing import bronze_records, corrupt_files
from smogline.operators.serving import latest_per_sensor
from smogline.schema import GOLD_SCHEMA
from smogline.session import scratch_path
from smogline.sources.fetch import HttpTransport
from smogline.streaming.response_stream import land_batch, read_landed_items


def _results(spark, texts, expression):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string").repartition(2)
    return [r[0] for r in df.orderBy("i").select(expression(F.col("text"))).collect()]


def test_only_one_json_value_counts(spark):
    good = ['{"a": [1, 2]}', " [1] ", '"x"', "12", "true", "NaN", "-Infinity", '{"a": "]"}', "[]", '["-INF", "\\"+Infinity"]', "[1e+5]"]
    bad = ["{'results': []}", "12 34", '{"a":1} {"b":2}', '{"a":1}]', "[1]]", "[1][2]", "1,2", "", " ", "{", "1],[0", None]
    bad += ['{"results":[]},{"x":1}]}', "1,0]", "1,0]]", "[1,0],2]", '1],"x":[0', "1,", "-INF", "+Infinity", '["x", INF]', '["\\\\", +INF]']
    assert all(_results(spark, good, lambda t: parse_json(t).isNotNull()))
    assert not any(_results(spark, bad, lambda t: parse_json(t).isNotNull()))
    sizes = _results(spark, ["[]", "[1, [2], null]", "[1][2]", "[1],[2]", "1", "{}", None], lambda t: F.size(parse_json_array(t)))
    assert [None if n in (None, -1) else n for n in sizes] == [0, 3, None, None, None, None, None]


def test_glued_records_make_a_file_corrupt(spark):
    record = '{"location_id": 1, "sensor_id": 2, "measurement_value": 3.0, "utc_timestamp": "2024-01-01"}'
    contents = {"lines": f"{record}\n{record}", "array": f"[{record}, {record}]", "glued lines": record * 2,
                "glued arrays": f"[{record}][{record}]",
                "lost start": f"{record},{record}]", "stray brackets": f"[{record}],[]],[1", "nested lost start": f"[{record}],[]]", "single quotes": record.replace('"', "'")}
    rows = [(k, dt.datetime(2024, 1, 1), v) for k, v in contents.items()]
    files = spark.createDataFrame(rows, "file_name string, landed_at timestamp, content string")
    read = {r.file_name: r["count"] for r in bronze_records(files).groupBy("file_name").count().collect()}
    assert read == {"lines": 2, "array": 2}
    assert {r.file_name for r in corrupt_files(files).collect()} == contents.keys() - read.keys()


def test_integers_have_no_fraction(spark):
    texts = ["7", "7.0", "7.5", "1e-20", "1e3", "7.00000000000000000001", "9223372036854775807", "9223372036854775808", "-3", '"7.0"']
    found = _results(spark, texts, lambda t: lax_long(parse_json(t)))
    assert found == [7, 7, None, None, 1000, None, 9223372036854775807, None, -3, 7]


def test_instants_end_with_the_text(spark):
    found = _results(spark, ["2024-01-01\n", "2024-01-01T00:00:00Z\n", "2024-01-01"], lambda t: parse_instant(t).isNull())
    assert found == [True, True, False]


def test_reading_without_instant_is_never_the_newest(spark):
    when = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(1, 1, 5.0, None, None, None, when.date(), when), (1, 1, 6.0, when, None, None, when.date(), when)]
    assert latest_per_sensor(spark.createDataFrame(rows, GOLD_SCHEMA)).first().measurement_value == 6.0


def test_dropped_connection_is_an_answer(monkeypatch):
    def dropped(*args, **kwargs):
        raise http.client.RemoteDisconnected("closed")

    monkeypatch.setattr("urllib.request.urlopen", dropped)
    assert HttpTransport(retries=0).get("http://station.invalid/1/latest") == (None, None)


def test_replayed_batch_replaces_half_written_output(spark):
    item = ('{"datetime": {"utc": "2024-01-01T00:00:00Z", "local": "x"}, "value": 1, "coordinates": null, '
            '"sensorsId": 3, "locationsId": 4}')
    rows = [(1, 4, "latest", dt.datetime(2024, 1, 1), 200, f'{{"meta": {{}}, "results": [{item}]}}')]
    batch = spark.createDataFrame(rows, "response_id long, location_id long, endpoint string, requested_at timestamp, status int, body string")
    root = scratch_path(spark, "replay")
    spark.createDataFrame([("half",)], "value string").write.text(f"{root}/bronze/batch=5")
    for _ in range(2):
        land_batch(batch, 5, f"{root}/bronze", f"{root}/rejects")
    assert [r.sensor_id for r in read_landed_items(spark, f"{root}/bronze").collect()] == [3]
