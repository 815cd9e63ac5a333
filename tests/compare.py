"""Order-insensitive comparison of query results."""

import datetime as dt
import math
from collections import Counter

import pandas as pd


def _cell(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, pd.Timestamp):
        if pd.isna(v):
            return None
        v = v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v
        return v.to_pydatetime().isoformat()
    if isinstance(v, dt.datetime):
        if v.tzinfo:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return _cell(v.item())
    return v


def rows_of_spark(df):
    return Counter(tuple(_cell(v) for v in row) for row in df.collect())


def rows_of_duckdb(con, sql):
    rel = con.sql(sql)
    return Counter(tuple(_cell(v) for v in row) for row in rel.fetchall())


def assert_same_rows(expected: Counter, actual: Counter):
    missing = expected - actual
    extra = actual - expected
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} rows extra, e.g. {list(extra)[:3]}"
    )
