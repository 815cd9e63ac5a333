"""Incremental jobs: replayed batches write nothing twice; restarts resume where they stopped."""

import datetime as dt
import os

from pyspark.sql import functions as F

from smogline.schema import SILVER_COLUMNS
from smogline.session import scratch_path
from smogline.sources.gold import create_gold, read_gold
from smogline.sources.silver import read_silver
from smogline.streaming.gold_stream import merge_batch_into_gold
from smogline.streaming.response_stream import land_batch, not_landed_before, read_landed_items
from smogline.streaming.silver_stream import add_batch_to_silver, start_silver_stream

UTC = dt.timezone.utc


def _local(path):
    return path[len("file:") :] if path.startswith("file:") else path


def _write_file(folder, name, content, landed):
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as f:
        f.write(content)
    seconds = landed.timestamp()
    os.utime(path, (seconds, seconds))


def test_replayed_response_batch_lands_once(spark):
    # Made-up saved response with two items, one of them rejected.
    body = (
        '{"results": [{"datetime": {"utc": "2024-01-01T00:00:00Z", "local": "x"}, "value": 1, '
        '"sensorsId": 1, "locationsId": 2}, {"value": 1}]}'
    )
    batch = spark.createDataFrame(
        [(7, 2, "latest", dt.datetime(2024, 1, 1, tzinfo=UTC), 200, body)],
        "response_id long, location_id long, endpoint string, requested_at timestamp, status int, body string",
    )
    root = scratch_path(spark, "response-batch")
    land_batch(batch, 0, f"{root}/bronze", f"{root}/rejects")
    land_batch(batch, 0, f"{root}/bronze", f"{root}/rejects")
    items = read_landed_items(spark, f"{root}/bronze").collect()
    assert [(r["response_id"], r["item_pos"], r["sensor_id"]) for r in items] == [(7, 0, 1)]
    assert spark.read.parquet(f"{root}/rejects").count() == 1


def test_response_saved_again_later_lands_once(spark):
    schema = "response_id long, requested_at timestamp, body string"
    day = dt.datetime(2024, 1, 1, tzinfo=UTC)
    # Made-up responses: 2 is saved again in the second batch, 4 twice within it, 5 without a request time.
    first = spark.createDataFrame([(1, day, "a"), (2, day, "b"), (5, None, "e")], schema)
    second = spark.createDataFrame(
        [(2, day, "b"), (3, day + dt.timedelta(days=1), "c"), (4, day, "d"), (4, day, "d"), (5, None, "e")], schema
    )
    ids = scratch_path(spark, "response-ids")

    def new(batch, batch_id):
        return sorted(r.response_id for r in not_landed_before(batch, batch_id, ids).collect())

    assert new(first, 0) == new(first, 0) == [1, 2, 5]
    assert new(second, 1) == new(second, 1) == [3, 4, 4]
    assert new(first, 0) == [1, 2, 5]
    assert new(first.limit(0), 2) == []


def test_replayed_silver_batch_counts_once(spark):
    record = '{"location_id": 1, "sensor_id": 2, "measurement_value": 3.0, "utc_timestamp": "2024-02-%dT23:00:00Z"}'
    # Made-up landed files; the last one is cut off.
    contents = ["\n".join([record % 28, record % 28, record % 29]), "[" + record % 27 + "]", "[" + record % 27]
    landed = dt.datetime(2024, 3, 1, tzinfo=UTC)
    files = spark.createDataFrame(
        [(f"landing/{i}.json", landed, c) for i, c in enumerate(contents)],
        "file_name string, landed_at timestamp, content string",
    )
    root = scratch_path(spark, "silver-batch")
    for batch_id in (0, 0, 1):
        add_batch_to_silver(files.where(F.col("file_name") != f"landing/{batch_id}.json"), batch_id, f"{root}/silver", f"{root}/aside")
    dates = sorted(r.ingest_date for r in read_silver(spark, f"{root}/silver").collect())
    assert dates == ["2024-02-27", "2024-02-28", "2024-02-28", "2024-02-29"]
    assert [r.file_name for r in spark.read.parquet(f"{root}/aside").collect()] == ["landing/2.json"] * 2


def test_replayed_gold_batch_inserts_once(spark):
    files = spark.createDataFrame(
        [
            (
                "landing/a.json",
                dt.datetime(2024, 3, 1, tzinfo=UTC),
                '[{"location_id": 1, "sensor_id": 2, "measurement_value": 3.0, "utc_timestamp": "2024-02-29T23:00:00Z"}]',
            )
        ],
        "file_name string, landed_at timestamp, content string",
    )
    gold = scratch_path(spark, "gold-batch")
    create_gold(spark, gold)
    quarantine = scratch_path(spark, "quarantine")
    assert merge_batch_into_gold(spark, files, 0, gold, quarantine, "2024-04-01T00:00:00Z") == 1
    assert merge_batch_into_gold(spark, files, 0, gold, quarantine, "2024-04-01T00:00:00Z") == 0
    assert read_gold(spark, gold).count() == 1


def test_silver_stream_resumes_after_restart(spark):
    root = scratch_path(spark, "silver-stream-test")
    landing = _local(f"{root}/landing")
    record = '{"location_id": 1, "sensor_id": %d, "measurement_value": 1.0, "utc_timestamp": "2024-02-0%dT00:00:00Z"}'
    # Made-up landed files: two now, one corrupt, one more after the restart.
    _write_file(landing, "f1.json", "[" + record % (1, 1) + "]", dt.datetime(2024, 2, 1, 1, tzinfo=UTC))
    _write_file(landing, "f2.json", record % (2, 2) + "\n" + record % (3, 2), dt.datetime(2024, 2, 2, 1, tzinfo=UTC))
    _write_file(landing, "bad.json", '[{"location_id": 1', dt.datetime(2024, 2, 2, 2, tzinfo=UTC))

    def run():
        start_silver_stream(
            spark, landing, f"{root}/silver", f"{root}/quarantine", f"{root}/checkpoint"
        ).awaitTermination()

    run()
    assert read_silver(spark, f"{root}/silver").count() == 3
    _write_file(landing, "f3.json", "[" + record % (4, 3) + "]", dt.datetime(2024, 2, 3, 1, tzinfo=UTC))
    run()
    silver = read_silver(spark, f"{root}/silver").select(*SILVER_COLUMNS)
    assert sorted(r["sensor_id"] for r in silver.collect()) == [1, 2, 3, 4]
    assert silver.where(F.col("ingest_date") == "2024-02-03").count() == 1
    assert [r["file_name"].rsplit("/", 1)[-1] for r in spark.read.parquet(f"{root}/quarantine").collect()] == ["bad.json"]
