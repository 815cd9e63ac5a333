"""Landed files, timestamp parsing and Silver rows."""

import datetime as dt
import json
import math
import os
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from smogline.functions.timeparse import parse_instant, utc_date_text
from smogline.operators.landing import bronze_records, corrupt_files
from smogline.plans import landing as plans
from tests.compare import _cell

UTC = dt.timezone.utc

TIMESTAMP_CASES = [
    ("2024-01-01T12:00:00Z", dt.datetime(2024, 1, 1, 12, 0), "2024-01-01"),
    ("2024-01-01T23:30:00-03:00", dt.datetime(2024, 1, 2, 2, 30), "2024-01-02"),
    ("2024-01-01T12:00:00.123456789Z", dt.datetime(2024, 1, 1, 12, 0, 0, 123456), "2024-01-01"),
    ("2024-01-01T12:00:00.5+00:00", dt.datetime(2024, 1, 1, 12, 0, 0, 500000), "2024-01-01"),
    ("2024-01-01 12:00", dt.datetime(2024, 1, 1, 12, 0), "2024-01-01"),
    ("2024-01-01", dt.datetime(2024, 1, 1), "2024-01-01"),
    ("nope", None, None),
    ("12:00:00", None, None),
    ("2024-02-30T00:00:00Z", None, None),
    ("2024-13-01T00:00:00Z", None, None),
    ("2024-01-01T24:00:00Z", None, None),
    ("", None, None),
    (" 2024-01-01T12:00:00Z", None, None),
]


def test_timestamp_cases(spark):
    # Session zone set away from UTC: results must not depend on it.
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        df = spark.createDataFrame([(t,) for t, _, _ in TIMESTAMP_CASES], "t string")
        out = df.select(
            "t",
            F.unix_micros(parse_instant(F.col("t"))).alias("micros"),
            utc_date_text(parse_instant(F.col("t"))).alias("day"),
        ).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    got = {r["t"]: (r["micros"], r["day"]) for r in out}
    for text, instant, day in TIMESTAMP_CASES:
        micros = None if instant is None else round(instant.replace(tzinfo=UTC).timestamp() * 1_000_000)
        assert got[text] == (micros, day), text


def _landing(spark, contents):
    rows = [(f"landing/b_{i}.json", dt.datetime(2024, 3, 1, tzinfo=UTC), c) for i, c in enumerate(contents)]
    return spark.createDataFrame(rows, "file_name string, landed_at timestamp, content string")


def test_file_layouts(spark):
    # Made-up landed files: an array, JSON Lines, a truncated upload, an empty array, bare NaN.
    contents = [
        '[{"location_id": 1, "sensor_id": 2, "measurement_value": 3.5, "utc_timestamp": "2024-01-01T00:00:00Z"}]',
        '{"location_id": 1, "sensor_id": 2, "measurement_value": NaN, "utc_timestamp": "x"}\n\n'
        '{"location_id": 1.0, "sensor_id": "2", "measurement_value": 1, "utc_timestamp": 5, "latitude": 1, "longitude": 2}\n',
        '[{"location_id": 1, "sensor_id": 2',
        "[]",
        "[1, 2]",
    ]
    files = _landing(spark, contents)
    recs = bronze_records(files).orderBy("file_name", "record_pos").collect()
    assert [(r["file_name"], r["record_pos"]) for r in recs] == [
        ("landing/b_0.json", 0),
        ("landing/b_1.json", 0),
        ("landing/b_1.json", 1),
    ]
    assert math.isnan(recs[1]["measurement_value"])
    # 1.0 is not an integer token and "2" not a number: both null; 5 is not a string.
    assert recs[2]["location_id"] is None and recs[2]["sensor_id"] is None and recs[2]["utc_timestamp"] is None
    assert recs[2]["latitude"] == 1.0
    assert sorted(r["file_name"] for r in corrupt_files(files).collect()) == ["landing/b_2.json", "landing/b_4.json"]


# ---- brute force over the odd tables


def _py_records(content):
    def typed(rec):
        def integer(v):
            return v if isinstance(v, int) and not isinstance(v, bool) and -(2**63) <= v < 2**63 else None

        def number(v):
            return float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None

        return (
            integer(rec.get("location_id")),
            integer(rec.get("sensor_id")),
            number(rec.get("measurement_value")),
            rec.get("utc_timestamp") if isinstance(rec.get("utc_timestamp"), str) else None,
            number(rec.get("latitude")),
            number(rec.get("longitude")),
        )

    try:
        doc = json.loads(content)
        if isinstance(doc, list) and all(isinstance(r, dict) for r in doc):
            return [typed(r) for r in doc]
    except ValueError:
        pass
    lines = [line for line in re.split(r"\r\n|\n|\r", content) if line.strip()]
    try:
        docs = [json.loads(line) for line in lines]
    except ValueError:
        return None
    if lines and all(isinstance(r, dict) for r in docs):
        return [typed(r) for r in docs]
    return None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_bronze_scan_matches_brute_force(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    pdf = spark.read.parquet(os.path.join(data_dir, "landing_files.parquet")).toPandas()
    expected, corrupt = Counter(), set()
    for row in pdf.itertuples():
        recs = _py_records(row.content)
        if recs is None:
            corrupt.add(row.file_name)
            continue
        for pos, rec in enumerate(recs):
            expected[tuple(_cell(v) for v in (row.file_name, pos, *rec))] += 1
    got = Counter(tuple(_cell(v) for v in r) for r in plans.bronze_scan(spark, data_dir).collect())
    assert got == expected
    assert {r["file_name"] for r in plans.bronze_quarantine(spark, data_dir).collect()} == corrupt


def test_silver_rows_plus_rejects_equal_records(spark, sf001):
    records = plans.bronze_scan(spark, sf001).count()
    silver = plans.gold_project(spark, sf001).count()
    rejects = plans.silver_rejects(spark, sf001).count()
    assert silver + rejects == records
    per_file = plans.skip_empty_batch(spark, sf001).agg(F.sum("records")).first()[0]
    assert per_file == silver


def test_flattened_landing_agrees_with_the_separate_readers(spark, odd):
    from smogline.operators.landing import corrupt_of_landed, landed_rows, rejects_of_landed, silver_of_landed, silver_rows

    files = spark.read.parquet(os.path.join(odd, "landing_files.parquet"))
    landed = landed_rows(files)

    def rows(df):
        return Counter(tuple(_cell(v) for v in r) for r in df.collect())

    assert rows(silver_of_landed(landed)) == rows(silver_rows(files).select(*silver_of_landed(landed).columns))
    assert rows(rejects_of_landed(landed)) == rows(plans.silver_rejects(spark, odd))
    assert rows(corrupt_of_landed(landed)) == rows(plans.bronze_quarantine(spark, odd))
