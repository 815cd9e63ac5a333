"""Stations, tiles, value versions, percentiles and alarms against brute force on small made-up and given rows."""

import datetime as dt
import json
import math
import os
import random
import unicodedata

import pytest
from pyspark.sql import functions as F

from smogline.operators.landing import silver_rows
from smogline.operators import resampling
from smogline.operators.same_station import with_common_id
from smogline.plans import corrections, places, sensors
from smogline.schema import GOLD_SCHEMA
from smogline.session import scratch_path
from smogline.streaming.alarm_stream import read_alarms, update_alarms
from tests.test_oracle_sql import duck

UTC = dt.timezone.utc


def metres(a, b):
    (la, lo), (lb, lp) = (map(math.radians, x) for x in (a, b))
    h = math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((lp - lo) / 2) ** 2
    return 2 * 6_371_008.8 * math.asin(math.sqrt(min(1.0, h)))


def brute_stations(rows):
    def name(text):
        text = "".join(c for c in unicodedata.normalize("NFKD", text or "") if not unicodedata.combining(c)).lower()
        return " ".join("".join(c if c.isalnum() else " " for c in text).split())

    names = {i: name(text) for i, text, *_ in rows}
    at = {i: (a, b) for i, _, a, b in rows if a is not None and b is not None}
    group = {i: i for i in names}
    while True:
        before = dict(group)
        for i in at:
            for j in at:
                if names[i] and names[i] == names[j] and metres(at[i], at[j]) <= 1000:
                    group[i] = group[j] = min(group[i], group[j])
        if group == before:
            return {i: (g, list(group.values()).count(g)) for i, g in group.items()}


def test_duplicate_stations(spark, odd):
    sites = spark.read.parquet(os.path.join(odd, "sites.parquet")).select("location_id", "site_name", "latitude", "longitude")
    rows = [tuple(r) for r in sites.collect()]
    step = 0.008  # about 890 m
    chain = [(10**9 + i, ("São João 2", " SAO-JOAO_2. ", "São João ²")[i % 3], 80.0, 179.9 + i * step * 5 - 360 * (i > 2)) for i in range(7)]
    rows += chain + [(10**10, "SAO JOAO 2", 10.0, 10.0), (10**10 + 1, "--", 80.0, 179.9), (10**10 + 2, "??", 80.0, 179.9), (10**10 + 3, "sao joao 2", None, 1.0)]
    found = with_common_id(spark.createDataFrame(rows, sites.schema).withColumn("id", F.lit("other")))
    expected = brute_stations(rows)
    assert {r.location_id: (r.common_id, r.listings) for r in found.collect()} == expected
    assert expected[10**9 + 6] == (10**9, 7)
    assert with_common_id(sites.limit(0)).collect() == []


def test_tiles_match_sql_and_add_up(spark, odd):
    found = {(r.zoom, r.x, r.y): (r.points, r.mean_value) for r in places.map_tiles(spark, odd).collect()}
    expected = {tuple(r[:3]): r[3:] for r in duck(odd).sql(places.MAP_TILES_SQL).fetchall()}
    assert found.keys() == expected.keys()
    for tile, (points, mean) in found.items():
        assert (points, mean) == (expected[tile][0], pytest.approx(expected[tile][1]))
    assert len({sum(n for (z, _, _), (n, _) in found.items() if z == zoom) for zoom in range(15)}) == 1


def test_versions_of_a_reading(spark):
    """Made-up files that bring one reading again, corrected, missing and in two versions at once."""
    landed = [(1, [5.0]), (2, [5.0]), (3, [6.0, 5.5]), (4, [float("nan")]), (5, [5.5]), (6, [5.0]), (7, [None])]
    item = {"location_id": 1, "sensor_id": 2, "utc_timestamp": "2024-02-01T12:00:00Z"}
    files = [(f"{day}-{i}", dt.datetime(2024, 3, day, tzinfo=UTC), json.dumps([item | {"measurement_value": v}])) for day, vs in landed for i, v in enumerate(vs)]
    files.append(("no key", dt.datetime(2024, 3, 1, tzinfo=UTC), json.dumps([item | {"sensor_id": None, "measurement_value": 1.0}])))
    silver = silver_rows(spark.createDataFrame(files, "file_name string, landed_at timestamp, content string"))
    found = [
        (r.version, r.measurement_value, r.valid_from.day, r.valid_to and r.valid_to.day, r.landings)
        for r in corrections.value_versions(silver).orderBy("version").collect()
    ]
    assert found == [(1, 5.0, 1, 3, 2), (2, 5.5, 3, 6, 2), (3, 5.0, 6, None, 1)]


def test_versions_match_brute_force(spark, odd):
    silver = silver_rows(spark.read.parquet(os.path.join(odd, "landing_files.parquet")))
    landed = {}
    for r in silver.select("location_id", "sensor_id", "timestamp_casted", "landed_at", "measurement_value").collect():
        *key, at, value = r
        if None not in key and value is not None and not math.isnan(value):
            known = landed.setdefault(tuple(key), {})
            known[at] = min(value, known.get(at, value))
    expected = []
    for key, values in landed.items():
        versions = []
        for at in sorted(values):
            if versions and versions[-1][0] == values[at]:
                versions[-1][2] += 1
            else:
                versions.append([values[at], at, 1])
        ends = [v[1] for v in versions[1:]] + [None]
        expected += [(*key, i, v, start, end, n) for i, ((v, start, n), end) in enumerate(zip(versions, ends), 1)]
    assert sorted(map(str, expected)) == sorted(str(tuple(r)) for r in corrections.correction_history(spark, odd).collect())


@pytest.mark.parametrize("days", [("2024-01-01", "2024-03-24"), ("2024-02-03", "2024-02-03")])
def test_percentiles_from_daily_summaries(spark, data_root, days):
    data = os.path.join(data_root, "sf0.01")
    gold, listed = (spark.read.parquet(f"{data}/{t}.parquet") for t in ("gold_readings", "site_sensors"))
    found = sensors.summarised_percentiles(spark, gold, listed, scratch_path(spark, "summaries"), *days)
    values = duck(data).sql(
        f"""SELECT lower(trim(parameter)), {sensors_unit()}, list(measurement_value) FROM gold_readings JOIN site_sensors USING (sensor_id)
            WHERE lower(CAST(measurement_value AS VARCHAR)) <> 'nan' AND CAST(timezone('UTC', utc_timestamp) AS DATE) BETWEEN DATE '{days[0]}' AND DATE '{days[1]}'
            GROUP BY ALL"""
    ).fetchall()
    rows = {(r.parameter, r.unit): r for r in found.values.collect()}
    assert len(rows) == len(values) > 5
    for parameter, unit, own in values:
        row = rows[parameter, unit]
        assert row.readings == len(own)
        for q, value in ((0.5, row["median"]), (0.95, row.p95)):
            assert value in own
            assert sum(v < value for v in own) <= (q + 0.01) * len(own)
            assert sum(v <= value for v in own) >= (q - 0.01) * len(own)
    assert all(r.median_error < 0.01 and r.p95_error < 0.01 for r in found.errors.collect())


def sensors_unit():
    return "CASE WHEN trim(units) IN ('µg/m³', 'μg/m³', 'ug/m3') THEN 'µg/m³' ELSE trim(units) END"


def made_up_dust(rng):
    """Readings of three sensors on both sides of the limit, with silences, loaded in any order."""
    rows, start = [], dt.datetime(2024, 2, 1, tzinfo=UTC)
    for sensor in (1, 2, 3):
        at = start
        for _ in range(150):
            at += dt.timedelta(hours=rng.choice([1, 1, 2, 5, 24, 24, 30]), microseconds=rng.choice([0, 0, 1]))
            rows.append((7, sensor, rng.choice([5.0, 14.0, 16.0, 30.0]), at, None, None, at.date(), start + dt.timedelta(days=rng.randint(60, 90))))
            if rng.random() < 0.1:
                rows.append((*rows[-1][:2], 9.0, *rows[-1][3:7], start + dt.timedelta(days=rng.randint(50, 95))))
    rng.shuffle(rows)
    return rows


def brute_alarms(rows, as_of):
    best = {}
    for _, sensor, value, at, _, _, _, loaded in rows:
        best[sensor, at] = min(best.get((sensor, at), (loaded, value)), (loaded, value))
    found = []
    for sensor in {s for s, _ in best}:
        series, open_ = sorted((at, v) for (s, at), (_, v) in best.items() if s == sensor), None
        last = None
        for at, _ in series:
            recent = [v for t, v in series if at - dt.timedelta(days=1) < t <= at]
            mean = sum(recent) / len(recent)
            if open_ and at - last >= dt.timedelta(days=1):
                found.append((sensor, open_[0], last + dt.timedelta(days=1), *open_[1:]))
                open_ = None
            if round(mean, 6) > 15:
                open_ = (open_[0], open_[1] + 1, max(open_[2], mean)) if open_ else (at, 1, mean)
            elif open_:
                found.append((sensor, open_[0], at, *open_[1:]))
                open_ = None
            last = at
        if open_:
            found.append((sensor, open_[0], last + dt.timedelta(days=1), *open_[1:]))
    return sorted((s, a.isoformat(), b.isoformat() if b <= as_of else None, n, round(m, 6)) for s, a, b, n, m in found)


def plain(alarms_found):
    utc = lambda t: t and t.astimezone(UTC).isoformat()
    return sorted((r.sensor_id, utc(r.opened_at), utc(r.closed_at), r.high_readings, round(r.peak_mean, 6)) for r in alarms_found.collect())


def test_alarms_are_revised_by_late_readings(spark):
    rows = made_up_dust(random.Random(4))
    as_of = max(r[3] for r in rows) + dt.timedelta(hours=2)
    listed = spark.createDataFrame([(1, " PM25", "ug/m3"), (2, "pm25", "µg/m³"), (3, "pm25", "µg/m³"), (4, "pm10", "ppm")], "sensor_id long, parameter string, units string")
    state = scratch_path(spark, "alarms")
    parts = [rows[i::4] for i in range(4)]
    for i, part in enumerate(parts):
        if i == 2:  # a batch that failed half-way runs again
            update_alarms(spark, spark.createDataFrame(part[:50], GOLD_SCHEMA), i, listed, state)
        update_alarms(spark, spark.createDataFrame(part, GOLD_SCHEMA), i, listed, state)
        seen = [r for p in parts[: i + 1] for r in p]
        expected = brute_alarms(seen, as_of)
        assert plain(read_alarms(spark, state, as_of.isoformat())) == expected
    assert len(expected) > 40
    update_alarms(spark, spark.createDataFrame([], GOLD_SCHEMA), 9, listed, state)
    assert plain(read_alarms(spark, state, as_of.isoformat())) == expected


def test_hours_of_many_sensors_are_spread_over_tasks(spark, monkeypatch):
    monkeypatch.setattr(resampling, "_HOURS_PER_TASK", 500, raising=False)
    readings = spark.range(200).select(
        F.col("id").alias("sensor_id"), F.lit("2024-01-01 00:30:00").cast("timestamp").alias("utc_timestamp"), F.lit(1.0).alias("measurement_value")
    )
    hours = resampling.hourly_means(readings, "2024-01-01", "2024-01-02")
    in_task = [r["count"] for r in hours.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(in_task) == 200 * 48 and max(in_task) < 1_500
