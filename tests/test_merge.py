"""Insert-only merges into Gold."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from smogline.operators.landing import silver_rows
from smogline.plans import gold_jobs
from smogline.session import scratch_path
from smogline.sources.gold import create_gold, read_gold, write_gold
from smogline.schema import GOLD_SCHEMA

UTC = dt.timezone.utc
AS_OF = "2024-04-01T00:00:00Z"


def _landing(spark, records_per_file):
    # Made-up landed files for these tests, one per hour of 2024-03-01.
    rows = []
    for i, records in enumerate(records_per_file):
        content = "\n".join(
            '{"location_id": %d, "sensor_id": %d, "measurement_value": %s, "utc_timestamp": "%s"}' % r for r in records
        )
        rows.append((f"landing/f{i}.json", dt.datetime(2024, 3, 1, i, tzinfo=UTC), content))
    return spark.createDataFrame(rows, "file_name string, landed_at timestamp, content string")


def _gold_with_one_row(spark):
    path = scratch_path(spark, "gold-test")
    row = (1, 10, 10.0, dt.datetime(2024, 1, 1, tzinfo=UTC), None, None, dt.date(2024, 1, 1), dt.datetime(2024, 1, 2, tzinfo=UTC))
    write_gold(spark.createDataFrame([row], GOLD_SCHEMA), path)
    return path


MERGE_CASE = [
    [
        (1, 10, "99.0", "2024-01-01T00:00:00Z"),
        (1, 10, "98.0", "2023-12-31T21:00:00-03:00"),
        (1, 10, "20.0", "2024-01-01T01:00:00Z"),
        (1, 10, "20.0", "2024-01-01T01:00:00Z"),
        (1, 11, "30.0", "2024-01-01T00:00:00Z"),
        (2, 10, "40.0", "2024-01-01T00:00:00Z"),
    ]
]


@pytest.mark.parametrize("dedupe,rows,mean", [(False, 5, 24.0), (True, 4, 25.0)])
def test_merge_case(spark, dedupe, rows, mean):
    gold = _gold_with_one_row(spark)
    silver = silver_rows(_landing(spark, MERGE_CASE))
    first = gold_jobs.merge_silver(spark, silver, gold, AS_OF, dedupe=dedupe)
    assert first.count == rows - 1
    table = read_gold(spark, gold)
    figures = table.agg(F.count(F.lit(1)), F.count_distinct("sensor_id"), F.avg("measurement_value")).first()
    assert tuple(figures) == (rows, 2, mean)
    assert table.where("location_id = 1 AND sensor_id = 10 AND utc_timestamp = '2024-01-01 00:00:00'").first()[
        "measurement_value"
    ] == 10.0
    second = gold_jobs.merge_silver(spark, silver, gold, AS_OF, dedupe=dedupe)
    assert second.count == 0 and second.inserted.count() == 0


def test_earliest_landed_file_wins(spark):
    gold = scratch_path(spark, "gold-empty")
    create_gold(spark, gold)
    landing = _landing(spark, [[(5, 50, "2.0", "2024-02-01T00:00:00Z")], [(5, 50, "1.0", "2024-02-01T00:00:00+00:00")]])
    result = gold_jobs.merge_silver(spark, silver_rows(landing), gold, AS_OF)
    assert [r["measurement_value"] for r in result.inserted.collect()] == [2.0]
    assert result.inserted.first()["last_updated"] == dt.datetime(2024, 4, 1)


def test_replay_equals_sequential_merges(spark):
    files = [
        [(1, 1, "1.0", "2024-02-01T00:00:00Z"), (1, 1, "1.0", "2024-02-01T00:00:00Z")],
        [(1, 1, "9.0", "2024-02-01T00:00:00Z"), (1, 2, "2.0", "2024-02-01T00:00:00Z")],
        [(1, 2, "3.0", "2024-02-01T00:00:00Z"), (1, 3, "4.0", "2024-02-01T00:00:00Z")],
    ]
    landing = _landing(spark, files)
    replayed = scratch_path(spark, "gold-replay")
    got = gold_jobs.replay_in_order(spark, landing, replayed).inserted
    sequential = scratch_path(spark, "gold-seq")
    create_gold(spark, sequential)
    for i in range(len(files)):
        one = silver_rows(landing.where(F.col("file_name") == f"landing/f{i}.json"))
        stamp = dt.datetime(2024, 3, 1, i, tzinfo=UTC).isoformat()
        gold_jobs.merge_silver(spark, one, sequential, stamp, dedupe=False)
    key = ["location_id", "sensor_id", "measurement_value", "utc_timestamp", "last_updated"]
    assert sorted(tuple(r) for r in got.select(key).collect()) == sorted(
        tuple(r) for r in read_gold(spark, sequential).select(key).collect()
    )
    assert got.count() == 4


def test_backfill_only_touches_range(spark):
    gold = scratch_path(spark, "gold-backfill")
    create_gold(spark, gold)
    landing = _landing(spark, [[(1, 1, "1.0", "2024-02-01T00:00:00Z"), (1, 1, "1.0", "2024-02-05T00:00:00Z")]])
    result = gold_jobs.backfill(spark, silver_rows(landing), gold, "2024-02-01", "2024-02-02", AS_OF)
    assert [r["ingest_date"] for r in result.inserted.collect()] == [dt.date(2024, 2, 1)]
    again = gold_jobs.backfill(spark, silver_rows(landing), gold, "2024-02-01", "2024-02-02", AS_OF)
    assert again.count == 0


def test_backfill_sees_rows_filed_under_a_local_date(spark, capsys):
    gold = scratch_path(spark, "gold-local-date")
    # Reading at 01:00 UTC on Feb 2, filed under the local date Feb 1 (UTC-3).
    row = (1, 1, 5.0, dt.datetime(2024, 2, 2, 1, tzinfo=UTC), None, None, dt.date(2024, 2, 1), dt.datetime(2024, 2, 3, tzinfo=UTC))
    write_gold(spark.createDataFrame([row], GOLD_SCHEMA), gold)
    landing = _landing(spark, [[(1, 1, "7.0", "2024-02-02T01:00:00Z"), (1, 1, "8.0", "2024-02-02T02:00:00Z")]])
    result = gold_jobs.backfill(spark, silver_rows(landing), gold, "2024-02-02", "2024-02-02", AS_OF)
    assert [r["measurement_value"] for r in result.inserted.collect()] == [8.0]


def test_gold_is_matched_wherever_a_reading_is_filed(spark, capsys):
    from smogline.operators.merge import gold_rows_for_days

    gold = scratch_path(spark, "gold-misfiled")
    loaded = dt.datetime(2024, 3, 1, tzinfo=UTC)
    filed = [(1, dt.date(2024, 2, 10)), (2, dt.date(2024, 2, 3)), (3, None)]
    rows = [(1, i, 1.0, dt.datetime(2024, 2, 10, 12, tzinfo=UTC), None, None, date, loaded) for i, date in filed]
    rows += [(1, 9, 1.0, dt.datetime(2024, 2, 11, 12, tzinfo=UTC), None, None, dt.date(2024, 2, 11), loaded)]
    write_gold(spark.createDataFrame(rows, GOLD_SCHEMA), gold)
    picked = gold_rows_for_days(read_gold(spark, gold), [dt.date(2024, 2, 10)])
    picked.explain(mode="formatted")
    assert "GreaterThanOrEqual(utc_timestamp,2024-02-10" in capsys.readouterr().out
    assert sorted(r["sensor_id"] for r in picked.collect()) == [1, 2, 3]
    landing = _landing(spark, [[(1, i, "7.0", "2024-02-10T12:00:00Z") for i in (1, 2, 3, 4)]])
    result = gold_jobs.backfill(spark, silver_rows(landing), gold, "2024-02-10", "2024-02-10", AS_OF)
    assert [r["sensor_id"] for r in result.inserted.collect()] == [4]


def test_null_keys_are_set_aside(spark):
    gold = scratch_path(spark, "gold-null-keys")
    create_gold(spark, gold)
    # Made-up landed file: one reading without a sensor id.
    rows = [("landing/n.json", dt.datetime(2024, 3, 1, tzinfo=UTC),
             '[{"location_id": 1, "measurement_value": 1.0, "utc_timestamp": "2024-02-01T00:00:00Z"},'
             ' {"location_id": 1, "sensor_id": 2, "measurement_value": 1.0, "utc_timestamp": "2024-02-01T00:00:00Z"}]')]
    landing = spark.createDataFrame(rows, "file_name string, landed_at timestamp, content string")
    aside = scratch_path(spark, "aside")
    result = gold_jobs.merge_silver(spark, silver_rows(landing), gold, AS_OF, set_aside_path=aside)
    assert result.count == 1
    assert [r["sensor_id"] for r in spark.read.parquet(aside).collect()] == [None]
