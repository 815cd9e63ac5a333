"""The upsert of landed readings into Gold, and moving misfiled rows. All readings are made up for the tests."""

import datetime as dt
import glob

import pytest
from pyspark.sql import SparkSession

from smogline.operators.landing import silver_rows
from smogline.plans.upkeep import repair_dates, upsert_gold
from smogline.schema import GOLD_SCHEMA
from smogline.session import scratch_path
from smogline.sources.gold import read_gold, write_gold

AS_OF = "2024-04-01T00:00:00Z"
NOON = dt.datetime(2024, 2, 1, 12, tzinfo=dt.timezone.utc)


def _gold(sensor, value, day=1, loaded=1):
    stamp = dt.datetime(2024, 3, loaded, tzinfo=dt.timezone.utc)
    return (1, sensor, value, NOON, None, None, dt.date(2024, 2, day), stamp)


def test_upsert(spark):
    gold = spark.createDataFrame(
        [_gold(1, 1.0), _gold(2, 2.0, day=9), _gold(3, 3.0), _gold(4, float("nan")), _gold(5, 5.0, loaded=1), _gold(5, 6.0, loaded=2)],
        GOLD_SCHEMA,
    )
    landed = {
        1: [(2, "8.5"), (1, "7.5")],  # corrected twice: the later file counts
        2: [(1, "2.0")],  # unchanged
        3: [(3, "NaN"), (2, "null")],  # missing values replace nothing
        4: [(1, "4.5")],
        6: [(2, "NaN"), (1, "6.5")],  # new
    }
    rows = [
        (f"f{sensor}-{day}", dt.datetime(2024, 3, day), f'[{{"location_id": 1, "sensor_id": {sensor}, "measurement_value": {value}, '
         '"utc_timestamp": "2024-02-01T12:00:00Z"}]')
        for sensor, files in landed.items() for day, value in files
    ]
    silver = silver_rows(spark.createDataFrame(rows, "file_name string, landed_at timestamp, content string"))
    path = scratch_path(spark, "gold")
    other_day = dt.date(2024, 2, 3)
    write_gold(gold.unionAll(spark.createDataFrame([(*_gold(7, 7.0)[:6], other_day, _gold(7, 7.0)[7])], GOLD_SCHEMA)), path)
    untouched = sorted(glob.glob(f"{_local(path)}/ingest_date={other_day}/*"))
    report = upsert_gold(spark, silver, path, AS_OF, scratch_path(spark, "work"))
    assert {(r.change, r.readings) for r in report.collect()} == {("inserted", 1), ("corrected", 2), ("repeated", 1)}
    after = read_gold(spark, path)
    found = {r.sensor_id: (r.measurement_value, r.ingest_date.day, r.last_updated.month) for r in after.collect()}
    assert found == {1: (8.5, 1, 4), 2: (2.0, 9, 3), 3: (3.0, 1, 3), 4: (4.5, 1, 4), 5: (6.0, 1, 3), 6: (6.5, 1, 4), 7: (7.0, 3, 3)}
    assert after.count() == 7
    assert untouched and untouched == sorted(glob.glob(f"{_local(path)}/ingest_date={other_day}/*"))
    assert upsert_gold(spark, silver, path, "2024-05-01T00:00:00Z", scratch_path(spark, "work")).collect() == []
    assert upsert_gold(spark, silver, path, "2024-05-01T00:00:00Z", scratch_path(spark, "work"), [NOON.date()]).collect() == []


def _local(path):
    return path.removeprefix("file:")


def test_misfiled_rows_move_and_none_is_lost(spark, monkeypatch):
    path, work = scratch_path(spark, "gold"), scratch_path(spark, "work")
    rows = [_gold(1, 1.0), _gold(2, float("nan"), day=2), _gold(2, float("nan")), _gold(3, 3.0, day=5), _gold(3, 3.0, day=5)]
    filed_right = (1, 9, 9.0, NOON + dt.timedelta(days=8), None, None, dt.date(2024, 2, 9), NOON)
    write_gold(spark.createDataFrame([*rows, filed_right], GOLD_SCHEMA), path)
    untouched = glob.glob(f"{_local(path)}/ingest_date=2024-02-09/*")

    # The first run is interrupted before it notes that it is done.
    monkeypatch.setattr(SparkSession, "range", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        repair_dates(spark, path, work)
    monkeypatch.undo()
    report = repair_dates(spark, path, work)
    assert {(r.old_date.day, r.new_date.day, r.readings) for r in report.collect()} == {(2, 1, 1), (5, 1, 2)}
    found = sorted((r.sensor_id, str(r.measurement_value), r.ingest_date.day) for r in read_gold(spark, path).collect())
    assert found == [(1, "1.0", 1), (2, "nan", 1), (2, "nan", 1), (3, "3.0", 1), (3, "3.0", 1), (9, "9.0", 9)]
    assert untouched == glob.glob(f"{_local(path)}/ingest_date=2024-02-09/*")
    assert repair_dates(spark, path, scratch_path(spark, "work")).collect() == []
