"""The full refresh: what it lands is read back with its known types, other Bronze files as they come."""

import datetime as dt
import math

from pyspark.sql import functions as F

from smogline.functions.timeparse import parse_any_instant, parse_instant
from smogline.operators.landing import landed_rows, with_instant
from smogline.plans import gold_jobs
from smogline.session import scratch_path
from smogline.sources.bronze import read_landing, read_written, write_batch
from smogline.sources.silver import read_silver

UTC = dt.timezone.utc
ITEM = '{"datetime": {"utc": "%s", "local": "x"}, "value": %s, "sensorsId": %d, "locationsId": 1}'


def test_landed_batch_is_not_read_as_text_of_unknown_form(spark, monkeypatch):
    # Made-up response, stored twice, with a value that is no number and a time that is none.
    items = [ITEM % ("2024-03-01T00:00:00Z", "1.5", 11), ITEM % ("2024-03-01", "NaN", 12), ITEM % ("noon", "2", 13)]
    saved = (10, dt.datetime(2024, 3, 2, tzinfo=UTC), 200, '{"results": [' + ", ".join(items) + "]}")
    responses = spark.createDataFrame(
        [saved, saved], "response_id long, requested_at timestamp, status int, body string"
    )
    root = scratch_path(spark, "refresh-test")
    # A made-up file from elsewhere, holding an array.
    earlier = '[{"location_id": 1, "sensor_id": 14, "measurement_value": 3, "utc_timestamp": "2024-02-01T00:00:00Z"}]'
    spark.createDataFrame([(earlier,)], "value string").coalesce(1).write.text(f"{root}/bronze/earlier")
    texts = []
    rebuild = gold_jobs.rebuild_silver

    def watched(spark, landing, *args):
        texts.extend(row["content"] for row in landing.where(F.length("content") > 0).collect())
        return rebuild(spark, landing, *args)

    monkeypatch.setattr(gold_jobs, "rebuild_silver", watched)
    result = gold_jobs.full_refresh(
        spark, responses, f"{root}/bronze", f"{root}/silver", f"{root}/gold", f"{root}/aside", "20240401_000000"
    )
    assert [t.strip() for t in texts] == [earlier]
    silver = {r["sensor_id"]: r for r in read_silver(spark, f"{root}/silver").collect()}
    assert sorted(silver) == [11, 12, 14]
    assert math.isnan(silver[12]["measurement_value"]) and silver[12]["ingest_date"] == "2024-03-01"
    assert [r["sensor_id"] for r in spark.read.parquet(f"{root}/aside/timestamps").collect()] == [13]
    assert sorted(r["sensor_id"] for r in result.merge.inserted.collect()) == [11, 12]


def test_written_batch_reads_like_text_of_unknown_form(spark):
    records = spark.createDataFrame(
        [
            (1, 2, 1.5, "2024-03-01T00:00:00Z", -22.9, -43.1),
            (-(2**63), 2**63 - 1, float("nan"), 'a "b"\n\\   é', float("inf"), float("-inf")),
            (3, 4, 1e-300, "", None, None),
            (3, 4, 12345678.123456789, "2024-03-01", 0.1, 1e22),
        ],
        "location_id long, sensor_id long, measurement_value double, utc_timestamp string, latitude double, longitude double",
    )
    batch = write_batch(records, scratch_path(spark, "bronze-typed"), "20240401_000000")
    fast = with_instant(read_written(spark, batch)).drop("content_chars")
    slow = landed_rows(read_landing(spark, batch, by_line=True)).drop("content_chars")
    assert fast.columns == slow.columns
    assert sorted(map(str, fast.collect())) == sorted(map(str, slow.collect()))
    assert fast.count() == 4


def test_usual_times_are_read_like_any_other(spark):
    days = ["2024-02-29", "2023-02-29", "0000-01-01", "9999-12-31", "1582-10-10", "2024-13-01", "2024-04-31"]
    clocks = ["00:00:00", "23:59:59.9", "24:00:00", "12:60:00", "12:00:60", "05:06:07.123456789"]
    zones = ["Z", "-00:00", "+18:00", "+18:01", "+14:60", "-03:30", "+99:99"]
    texts = spark.createDataFrame([(f"{d}T{c}{z}",) for d in days for c in clocks for z in zones], "t string")
    both = texts.select(parse_instant(F.col("t")).alias("usual"), parse_any_instant(F.col("t")).alias("any"))
    assert both.where(~F.col("usual").eqNullSafe(F.col("any"))).count() == 0
    # Four of the days, three of the clock times and four of the zones exist.
    assert both.where(F.col("usual").isNotNull()).count() == 4 * 3 * 4
