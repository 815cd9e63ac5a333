"""Live runs: every answer is saved, failed stations don't stop the others, histories are complete."""

import json

import pytest
from pyspark.sql import functions as F

from smogline.plans.jobs import RunFailed, read_batch
from smogline.plans.live import ingest_history, ingest_live
from smogline.session import scratch_path

AS_OF = "2024-03-20T00:00:00Z"


def _item(station, sensor, value=1.5):
    # Made-up reading; many share one instant.
    time = {"utc": "2024-03-19T00:00:00Z", "local": "x"}
    return {"datetime": time, "value": value, "sensorsId": sensor, "locationsId": station}


class MadeUpApi:
    """Station 1 answers with one good and one bad item, station 2 is overloaded, others never answer.

    Histories: station 1 has 23 readings, station 2 ten, others none.
    """

    def __init__(self, broken_page=None):
        self.broken_page = broken_page

    def get(self, url):
        path, _, query = url.partition("?")
        station, resource = path.split("/")[-2:]
        if resource == "latest":
            body = json.dumps({"results": [_item(1, 7), _item(1, 8, None)]})
            return {"1": (200, body), "2": (503, "busy")}.get(station, (None, None))
        asked = dict(part.split("=") for part in query.split("&"))
        assert asked["date_from"] == "2024-03-13T00:00:00.000000Z"
        page, limit = int(asked["page"]), int(asked["limit"])
        if page == self.broken_page:
            return 500, ""
        total = {"1": 23, "2": 10}.get(station, 0)
        sensors = range(total)[(page - 1) * limit : page * limit]
        return 200, json.dumps({"results": [_item(int(station), s) for s in sensors]})


@pytest.fixture
def sites(spark):
    # Made-up stations: three near the centre, one of them listed twice, and one far away.
    rows = [(1, -22.90, -43.17), (2, -22.91, -43.18), (2, -22.91, -43.18), (3, -22.91, -43.18), (4, 10.0, 10.0)]
    return spark.createDataFrame(rows, "location_id long, latitude double, longitude double")


def test_live_run_reports_every_station_and_lands_accepted_items(spark, sites):
    root = scratch_path(spark, "live-test")
    result = ingest_live(spark, sites, MadeUpApi(), f"{root}/answers", f"{root}/bronze", AS_OF)
    assert sorted(map(tuple, result.stations.collect())) == [(1, 200, 2, 1), (2, 503, 0, 0), (3, None, 0, 0)]
    assert [r["sensor_id"] for r in read_batch(spark, result.batch_path).collect()] == [7]
    assert spark.read.parquet(f"{root}/answers").where("body = 'busy'").count() == 1
    with pytest.raises(RunFailed):
        ingest_live(spark, sites, MadeUpApi(), f"{root}/again", f"{root}/bronze", AS_OF)


def test_live_run_without_accepted_items_writes_no_batch(spark, sites):
    root = scratch_path(spark, "live-empty")
    others = sites.where("location_id > 1")
    assert ingest_live(spark, others, MadeUpApi(), f"{root}/answers", f"{root}/bronze", AS_OF).batch_path is None


def test_history_takes_every_page_once(spark, sites):
    root = scratch_path(spark, "history-test")
    batch = ingest_history(spark, sites, MadeUpApi(), f"{root}/answers", f"{root}/bronze", AS_OF, page_items=5)
    landed = read_batch(spark, batch).groupBy("location_id").agg(F.sort_array(F.collect_list("sensor_id")).alias("s"))
    assert {r["location_id"]: r["s"] for r in landed.collect()} == {1: list(range(23)), 2: list(range(10))}


def test_history_with_a_missing_page_lands_nothing(spark, sites):
    root = scratch_path(spark, "history-gap")
    with pytest.raises(RunFailed):
        ingest_history(spark, sites, MadeUpApi(3), f"{root}/answers", f"{root}/bronze", AS_OF, page_items=5)
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        spark.read.text(f"{root}/bronze")
