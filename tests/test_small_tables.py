"""Queries over small tables made up for these tests, checked value by value."""

import datetime as dt

import pytest

from smogline.plans import jobs, landing, responses, serving
from smogline.schema import GOLD_SCHEMA
from smogline.session import scratch_path

UTC = dt.timezone.utc
NAN = float("nan")


def _time(day, hour=0, second=0, micros=0):
    return dt.datetime(2024, 3, day, hour, 0, second, micros, tzinfo=UTC)


@pytest.fixture(scope="module")
def data_dir(spark):
    folder = scratch_path(spark, "small-tables")
    record = '{"location_id": 1, "sensor_id": %d, "measurement_value": 2.0, "utc_timestamp": "%s"}'
    files = [
        ("a/run_20240310_060000.json", _time(10, 6, 0, 5), "[" + record % (1, "2024-03-10T01:00:00-03:00") + "]"),
        ("a/run_20240310_060001.json", _time(10, 6, 2), record % (2, "2024-03-08T05:59:59Z")),
        ("a/other.json", _time(10, 6), record % (3, "2024-03-08T06:00:00Z") + "\n" + record % (4, "yesterday")),
    ]
    spark.createDataFrame(files, "file_name string, landed_at timestamp, content string").write.parquet(
        f"{folder}/landing_files.parquet"
    )
    item = '{"datetime": {"utc": "x", "local": "y"}, "value": 1, "sensorsId": 1, "locationsId": 1%s}'
    places = ["", ', "coordinates": null', ', "coordinates": {"latitude": 0, "longitude": "200.5"}', ', "coordinates": 5']
    body = '{"results": [' + ", ".join(item % place for place in places) + "]}"
    spark.createDataFrame(
        [(5, 1, "latest", _time(1), 200, body)] * 2 + [(6, 1, "latest", _time(1), 500, body)],
        "response_id long, location_id long, endpoint string, requested_at timestamp, status int, body string",
    ).write.parquet(f"{folder}/api_responses.parquet")
    return folder


def test_position_only_where_an_item_has_one(spark, data_dir):
    found = sorted(map(tuple, responses.optional_coordinates(spark, data_dir).collect()))
    assert found == [(5, 0, False, None, None), (5, 1, False, None, None), (5, 2, True, 0.0, 200.5)]


def test_batch_labels_against_landing_times(spark, data_dir):
    found = {r["file_name"][2:]: tuple(r)[1:] for r in landing.batch_label(spark, data_dir).collect()}
    labels = {name: (label, matches) for name, (label, _, matches) in found.items()}
    assert labels["run_20240310_060000.json"] == ("20240310_060000", True)
    assert labels["run_20240310_060001.json"] == ("20240310_060001", False)
    assert found["other.json"][:2] == (None, None)


def test_dates_follow_utc(spark, data_dir):
    dates = {tuple(r) for r in landing.cast_date(spark, data_dir).collect()}
    assert dates == {(str(d), d) for d in (dt.date(2024, 3, 8), dt.date(2024, 3, 10))}


def test_late_readings_are_more_than_two_days_old(spark, data_dir):
    found = [(r["file_name"], r["delay_hours"]) for r in landing.late_landed_readings(spark, data_dir).collect()]
    assert found == [("a/run_20240310_060001.json", pytest.approx(48 + 3 / 3600))]


def test_dashboard_figures_and_datasets(spark):
    day = dt.date(2024, 3, 1)
    rows = [
        (1, 7, 2.675, _time(1), 1.0, 2.0, day, _time(2)),
        (1, 7, NAN, _time(2), 1.0, None, day, _time(2)),
        (2, 8, None, _time(3), None, None, day, _time(2)),
        (2, None, 2.675, _time(3), 0.0, 0.0, day, _time(2)),
    ]
    result = jobs.build_dashboard(spark, spark.createDataFrame(rows, GOLD_SCHEMA), scratch_path(spark, "board"), newest=2)
    assert [tuple(r) for r in result.figures.collect()] == [(4, 2, 2.675, "2.67 µg/m³")]
    points = spark.read.parquet(result.map_points_path).collect()
    assert sorted(map(tuple, points)) == [(0.0, 0.0, 2.675), (1.0, 2.0, 2.675)]
    series = spark.read.parquet(result.series_path).select("sensor_id", "series_pos", "utc_timestamp")
    order = series.orderBy("sensor_id", "series_pos").selectExpr("sensor_id", "series_pos", "day(utc_timestamp)")
    assert [tuple(r) for r in order.collect()] == [(7, 1, 2), (7, 2, 1), (8, 1, 3)]
    newest = spark.read.parquet(result.newest_rows_path).orderBy("pos").collect()
    assert [(r["pos"], r["sensor_id"]) for r in newest] == [(1, None), (2, 8)]


def test_estimate_of_sensors_is_close(spark, sf001):
    estimate = serving.approx_unique_sensors(spark, sf001).first()[0]
    assert estimate == pytest.approx(serving.unique_sensors(spark, sf001).first()[0], rel=0.05)
