"""The measurement contract: hand-written cases and a brute-force check over the odd tables."""

import json
import math
import os
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from smogline.operators.contract import ITEM_REASONS, accepted_records, coerce_items, rejected_records, response_items
from smogline.plans import responses as plans
from tests.compare import _cell

VALID = {
    "datetime": {"utc": "2024-01-01T12:00:00Z", "local": "2024-01-01T09:00:00-03:00"},
    "value": 12.5,
    "coordinates": {"latitude": -22.9, "longitude": -43.2},
    "sensorsId": 10,
    "locationsId": 1,
}

# (field, replacement JSON text or None to drop the field, accepted?)
CASES = [
    ("coordinates", None, True),
    ("coordinates", "null", True),
    ("coordinates", '{"latitude": 0, "longitude": 0}', True),
    ("coordinates", '{"latitude": 999, "longitude": 0}', True),
    ("coordinates", '{"latitude": -22.9}', False),
    ("coordinates", '{"latitude": null, "longitude": null}', False),
    ("coordinates", "{}", False),
    ("value", '"12.5"', True),
    ("value", "-1", True),
    ("value", "true", True),
    ("value", '"NaN"', True),
    ("value", "NaN", True),
    ("value", '" -Infinity "', True),
    ("value", '"1.5d"', False),
    ("value", '"0x1p3"', False),
    ("value", "null", False),
    ("value", None, False),
    ("sensorsId", '"10"', True),
    ("sensorsId", "10.0", True),
    ("sensorsId", '"10.00"', True),
    ("sensorsId", "true", True),
    ("sensorsId", "10.5", False),
    ("sensorsId", '"abc"', False),
    ("sensorsId", "99999999999999999999", False),
    ("locationsId", None, False),
    ("datetime", '{"utc": "2024-01-01T12:00:00Z"}', False),
    ("datetime", '{"utc": 1704110400, "local": "x"}', False),
    ("datetime", '{"utc": "nope", "local": "x"}', True),
    ("datetime", '"2024-01-01T12:00:00Z"', False),
    ("extra", "1", True),
]


def _item_text(field, replacement):
    parts = []
    for k, v in VALID.items():
        if k == field:
            continue
        parts.append(f"{json.dumps(k)}: {json.dumps(v)}")
    if replacement is not None:
        parts.append(f"{json.dumps(field)}: {replacement}")
    return "{" + ", ".join(parts) + "}"


def test_contract_cases(spark):
    # Made-up responses built for this test, one item per case.
    rows = [(i, 1, 200, '{"results": [' + _item_text(f, r) + "]}") for i, (f, r, _) in enumerate(CASES)]
    df = spark.createDataFrame(rows, "response_id long, location_id long, status int, body string")
    got = {r["response_id"]: r["accepted"] for r in coerce_items(response_items(df)).collect()}
    for i, (f, r, expected) in enumerate(CASES):
        assert got[i] is expected, (f, r)


def test_coerced_values(spark):
    rows = [(0, 1, 200, '{"results": [' + _item_text("value", '" nan "') + ", " + _item_text("sensorsId", '"10.0"') + "]}")]
    df = spark.createDataFrame(rows, "response_id long, location_id long, status int, body string")
    out = accepted_records(df).orderBy("item_pos").collect()
    assert math.isnan(out[0]["measurement_value"]) and out[1]["sensor_id"] == 10
    assert out[0]["utc_timestamp"] == "2024-01-01T12:00:00Z"


def test_envelopes(spark):
    # Made-up bodies: empty, non-JSON, null results, scalar results, truncated.
    bodies = ["{}", '{"results": []}', '{"results": null}', '{"results": [5]}', "<html>", "", '{"results": [', "[1]"]
    rows = [(i, 1, 200, b) for i, b in enumerate(bodies)]
    df = spark.createDataFrame(rows, "response_id long, location_id long, status int, body string")
    got = Counter((r["response_id"], r["reason"]) for r in rejected_records(df).collect())
    assert got == Counter(
        {
            (2, "results_not_array"): 1,
            (3, "item_not_object"): 1,
            (4, "body_not_json"): 1,
            (5, "body_not_json"): 1,
            (6, "body_not_json"): 1,
            (7, "results_not_array"): 1,
        }
    )
    assert accepted_records(df).count() == 0


def test_repeated_member_keeps_last(spark):
    body = '{"results": [{"datetime": {"utc": "a", "local": "b"}, "value": "x", "value": 3, "sensorsId": 1, "locationsId": 2}]}'
    df = spark.createDataFrame([(1, 1, 200, body)], "response_id long, location_id long, status int, body string")
    assert [r["measurement_value"] for r in accepted_records(df).collect()] == [3.0]


# ---- brute force: the same rules written directly in Python over parsed JSON

_DECIMAL = re.compile(r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$")
_INTEGER = re.compile(r"^([+-]?[0-9]+)([.]0+)?$")
_SPECIAL = {"nan": math.nan, "+nan": math.nan, "-nan": math.nan, "inf": math.inf, "+inf": math.inf,
            "infinity": math.inf, "+infinity": math.inf, "-inf": -math.inf, "-infinity": -math.inf}


def _blank_trim(s):
    return re.sub(r"^[ \t\n\x0b\f\r]+|[ \t\n\x0b\f\r]+$", "", s)


def py_double(v):
    if isinstance(v, bool):
        return float(v)
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, str):
        t = _blank_trim(v)
        if _DECIMAL.match(t):
            return float(t)
        return _SPECIAL.get(t.lower())
    return None


def py_long(v):
    def ok(i):
        return i if -(2**63) <= i <= 2**63 - 1 else None

    if isinstance(v, bool):
        return int(v)
    if isinstance(v, int):
        return ok(v)
    if isinstance(v, float):
        return ok(int(v)) if math.isfinite(v) and v.is_integer() else None
    if isinstance(v, str):
        m = _INTEGER.match(_blank_trim(v))
        return ok(int(m.group(1))) if m else None
    return None


def py_item(item):
    if not isinstance(item, dict):
        return "item_not_object", None
    d = item.get("datetime")
    if not (isinstance(d, dict) and isinstance(d.get("utc"), str) and isinstance(d.get("local"), str)):
        return "bad_datetime", None
    value = py_double(item.get("value"))
    if value is None:
        return "bad_value", None
    lat = lon = None
    if "coordinates" in item and item["coordinates"] is not None:
        c = item["coordinates"]
        if not isinstance(c, dict):
            return "bad_coordinates", None
        lat, lon = py_double(c.get("latitude")), py_double(c.get("longitude"))
        if lat is None or lon is None:
            return "bad_coordinates", None
    sensor = py_long(item.get("sensorsId"))
    if sensor is None:
        return "bad_sensorsId", None
    location = py_long(item.get("locationsId"))
    if location is None:
        return "bad_locationsId", None
    return None, (location, sensor, value, d["utc"], lat, lon)


def brute_force(pdf):
    accepted, rejects = Counter(), Counter()
    seen = set()
    for row in pdf.itertuples():
        if row.status != 200 or row.response_id in seen:
            continue
        seen.add(row.response_id)
        try:
            doc = json.loads(row.body)
        except (TypeError, ValueError):
            rejects[(row.response_id, None, "body_not_json")] += 1
            continue
        if not isinstance(doc, dict):
            rejects[(row.response_id, None, "results_not_array")] += 1
            continue
        if "results" not in doc:
            continue
        if not isinstance(doc["results"], list):
            rejects[(row.response_id, None, "results_not_array")] += 1
            continue
        for pos, item in enumerate(doc["results"]):
            reason, rec = py_item(item)
            if reason:
                rejects[(row.response_id, pos, reason)] += 1
            else:
                accepted[tuple(_cell(v) for v in (row.response_id, pos, *rec))] += 1
    return accepted, rejects


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_contract_matches_brute_force(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    pdf = spark.read.parquet(os.path.join(data_dir, "api_responses.parquet")).toPandas()
    accepted, rejects = brute_force(pdf)
    got = Counter(tuple(_cell(v) for v in r) for r in plans.contract_filter(spark, data_dir).collect())
    assert got == accepted
    got_rejects = Counter(tuple(r) for r in plans.contract_rejects(spark, data_dir).collect())
    assert got_rejects == rejects
    assert set(r for _, _, r in rejects if r not in ("body_not_json", "results_not_array")) <= set(ITEM_REASONS)


def test_accepted_plus_rejected_items_equal_all_items(spark, sf001):
    items = plans.results_explode(spark, sf001)
    coerced = plans.contract_coerce(spark, sf001)
    assert coerced.count() == coerced.where(F.col("accepted")).count() + coerced.where(~F.col("accepted")).count()
    item_rejects = plans.contract_rejects(spark, sf001).where(F.col("item_pos").isNotNull()).count()
    assert coerced.where(F.col("accepted")).count() + item_rejects == coerced.count()
    assert items.count() >= coerced.count()
