"""Silver rows, first-landed de-duplication, the Gold anti-join and JSON descriptions
checked against direct Python versions over the odd tables (nulls, repeats, bad texts)."""

import datetime as dt
import json
import math
import re
from collections import Counter

import pytest

from smogline.operators.landing import silver_rows
from smogline.operators.merge import first_landed, insertable
from smogline.plans import landing as landing_plans
from smogline.plans import responses as response_plans
from smogline.sources.tables import read_table
from tests.compare import _cell
from tests.test_landing_and_time import _py_records

_TS = re.compile(
    r"^([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[T ]([0-9]{2}):([0-9]{2})(?::([0-9]{2})(?:[.]([0-9]{1,9}))?)?)?(Z|[+-][0-9]{2}:[0-9]{2})?$"
)


def py_instant(text):
    if text is None:
        return None
    m = _TS.fullmatch(text)
    if not m:
        return None
    y, mo, d, h, mi, s, frac, zone = m.groups()
    try:
        base = dt.datetime(int(y), int(mo), int(d), int(h or 0), int(mi or 0), int(s or 0), int((frac or "").ljust(6, "0")[:6]))
    except ValueError:
        return None
    if zone and zone != "Z":
        sign = 1 if zone[0] == "+" else -1
        hh, mm = int(zone[1:3]), int(zone[4:6])
        if hh > 18 or mm > 59:
            return None
        base -= sign * dt.timedelta(hours=hh, minutes=mm)
    return base


def py_silver(pdf):
    out = []
    for row in pdf.itertuples():
        recs = _py_records(row.content)
        for pos, rec in enumerate(recs or []):
            instant = py_instant(rec[3])
            if instant is not None:
                out.append((row.file_name, row.landed_at, pos, *rec, instant))
    return out


def _order_key(r):
    _, landed, pos, loc, sensor, value, text, lat, lon, _ = r
    value_key = (value is None, math.isnan(value) if value is not None else False, value if value is not None and not math.isnan(value) else 0.0)
    return (landed, value_key, lat is None or lon is None, lat if lat is not None else 0.0, lon if lon is not None else 0.0)


@pytest.fixture(scope="module")
def odd_silver(spark, odd):
    pdf = read_table(spark, odd, "landing_files").toPandas()
    pdf["landed_at"] = pdf["landed_at"].dt.tz_localize(None) if pdf["landed_at"].dt.tz is not None else pdf["landed_at"]
    return py_silver(pdf)


def test_silver_rows(spark, odd, odd_silver):
    expected = Counter(tuple(_cell(v) for v in (r[3], r[4], r[5], r[6], r[7], r[8], r[9], r[9].date().isoformat())) for r in odd_silver)
    got = Counter(tuple(_cell(v) for v in r) for r in landing_plans.silver_project(spark, odd).where("timestamp_casted IS NOT NULL").collect())
    assert got == expected


def test_first_landed_and_anti_join(spark, odd, odd_silver):
    best = {}
    for r in odd_silver:
        key = (r[3], r[4], r[9])
        if None in key:
            continue
        if key not in best or _order_key(r) < _order_key(best[key]):
            best[key] = r
    chosen = Counter(tuple(_cell(v) for v in (k[0], k[1], r[5], k[2])) for k, r in best.items())
    landing = read_table(spark, odd, "landing_files")
    got = Counter(
        tuple(_cell(v) for v in row)
        for row in first_landed(silver_rows(landing)).select("location_id", "sensor_id", "measurement_value", "timestamp_casted").collect()
    )
    assert got == chosen
    gold = read_table(spark, odd, "gold_readings")
    gold_keys = {tuple(_cell(v) for v in r) for r in gold.select("location_id", "sensor_id", "utc_timestamp").collect()}
    expected_new = Counter(c for c in chosen.elements() if (c[0], c[1], c[3]) not in gold_keys)
    new = insertable(silver_rows(landing), gold, "2024-04-01T00:00:00Z")
    got_new = Counter(
        tuple(_cell(v) for v in r) for r in new.select("location_id", "sensor_id", "measurement_value", "utc_timestamp").collect()
    )
    assert got_new == expected_new


def _kind(v):
    if isinstance(v, dict):
        return "object"
    if isinstance(v, list):
        return "array"
    if isinstance(v, str):
        return "string"
    if isinstance(v, bool):
        return "boolean"
    if v is None:
        return "null"
    return "number"


def test_json_parse_and_explode(spark, odd):
    pdf = read_table(spark, odd, "api_responses").toPandas()
    described, exploded, seen = Counter(), Counter(), set()
    for row in pdf.itertuples():
        body = row.body
        try:
            doc = json.loads(body) if body is not None else None
            ok = body is not None
        except ValueError:
            doc, ok = None, False
        is_json = None if body is None else ok
        kind = _kind(doc["results"]) if ok and isinstance(doc, dict) and "results" in doc else None
        count = len(doc["results"]) if kind == "array" else None
        described[(row.response_id, is_json, kind, count)] += 1
        if row.response_id not in seen:
            seen.add(row.response_id)
            if kind == "array":
                for pos, item in enumerate(doc["results"]):
                    exploded[(row.response_id, pos, _kind(item))] += 1
    assert Counter(tuple(r) for r in response_plans.json_parse(spark, odd).collect()) == described
    assert Counter(tuple(r) for r in response_plans.results_explode(spark, odd).collect()) == exploded


def test_response_status_summary(spark, odd):
    pdf = read_table(spark, odd, "api_responses").toPandas().drop_duplicates("response_id")
    pdf["requested_at"] = pdf["requested_at"].dt.tz_localize(None)
    expected = Counter()
    for loc, g in pdf.groupby("location_id"):
        ok = g[g.status == 200]

        def unusable(body):
            try:
                doc = json.loads(body)
            except (TypeError, ValueError):
                return True
            return not isinstance(doc, dict) or not isinstance(doc.get("results", None), list)

        expected[
            (
                int(loc),
                len(g),
                len(ok),
                int(g.status.between(400, 499).sum()),
                int(g.status.between(500, 599).sum()),
                int(g.status.isna().sum()),
                _cell(ok.requested_at.max()) if len(ok) else None,
                int(sum(unusable(b) for b in ok.body)),
            )
        ] += 1
    got = Counter(tuple(_cell(v) for v in r) for r in response_plans.response_status_summary(spark, odd).collect())
    assert got == expected


def test_sensor_series_arrays(spark, odd):
    from smogline.plans import serving

    pdf = read_table(spark, odd, "gold_readings").toPandas()
    pdf["utc_timestamp"] = pdf["utc_timestamp"].dt.tz_localize(None)
    start, end = dt.datetime(2024, 3, 1), dt.datetime(2024, 3, 8)
    sel = pdf[(pdf.utc_timestamp >= start) & (pdf.utc_timestamp < end) & pdf.sensor_id.notna()]
    expected = {}
    for sensor, g in sel.groupby("sensor_id"):
        entries = sorted(
            zip(g.utc_timestamp, g.measurement_value),
            key=lambda e: (-e[0].value, math.isnan(e[1]), e[1] if not math.isnan(e[1]) else 0),
        )
        expected[int(sensor)] = (len(entries), [(_cell(t), _cell(v)) for t, v in entries])
    got = {
        r["sensor_id"]: (r["n"], [(_cell(e["utc_timestamp"]), _cell(e["measurement_value"])) for e in r["series"]])
        for r in serving.sensor_series_arrays(spark, odd).collect()
    }
    assert got == expected
