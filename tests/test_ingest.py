"""The ingest run: station choice, failure on an unsuccessful response, one batch per label."""

import datetime as dt
import os

import pytest

from smogline.plans.jobs import RunFailed, ingest
from smogline.session import scratch_path

UTC = dt.timezone.utc
ITEM = '{"datetime": {"utc": "2024-03-01T00:00:00Z", "local": "x"}, "value": 1.5, "sensorsId": %d, "locationsId": %d}'


def _tables(spark, status_of_station_2=200):
    # Made-up stations: two near the centre, one far away.
    sites = spark.createDataFrame(
        [(1, "a", -22.90, -43.17), (2, "b", -22.91, -43.18), (3, "c", 10.0, 10.0)],
        "location_id long, site_name string, latitude double, longitude double",
    )
    # Made-up saved responses; station 1 has an older and a newer one.
    responses = spark.createDataFrame(
        [
            (10, 1, "latest", dt.datetime(2024, 3, 1, tzinfo=UTC), 200, '{"results": [' + ITEM % (11, 1) + "]}"),
            (11, 1, "latest", dt.datetime(2024, 3, 2, tzinfo=UTC), 200, '{"results": [' + ITEM % (12, 1) + "]}"),
            (12, 2, "latest", dt.datetime(2024, 3, 2, tzinfo=UTC), status_of_station_2, '{"results": [' + ITEM % (21, 2) + "]}"),
            (13, 3, "latest", dt.datetime(2024, 3, 2, tzinfo=UTC), 200, '{"results": [' + ITEM % (31, 3) + "]}"),
        ],
        "response_id long, location_id long, endpoint string, requested_at timestamp, status int, body string",
    )
    return sites, responses


def test_ingest_lands_newest_response_per_near_station(spark):
    sites, responses = _tables(spark)
    root = scratch_path(spark, "bronze-test")
    result = ingest(spark, sites, responses, root, "2024-04-01T00:00:00Z")
    assert result.stations == [1, 2]
    assert sorted(r["sensor_id"] for r in result.records.collect()) == [12, 21]
    assert result.batch_path.endswith("/20240401_000000")
    with pytest.raises(Exception):
        ingest(spark, sites, responses, root, "2024-04-01T00:00:00Z")


def test_ingest_fails_without_writing_on_an_error_response(spark):
    sites, responses = _tables(spark, status_of_station_2=503)
    root = scratch_path(spark, "bronze-fail")
    with pytest.raises(RunFailed):
        ingest(spark, sites, responses, root, "2024-04-01T00:00:00Z")
    local = root[len("file:") :] if root.startswith("file:") else root
    assert not os.path.exists(local)
