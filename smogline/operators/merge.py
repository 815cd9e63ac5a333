"""Insert-only merge of Silver readings into Gold.

A reading's natural key is (location_id, sensor_id, instant). A Silver row
matches Gold when some Gold row has equal ids and the same instant at
microsecond precision; matched rows are never written again and existing
Gold rows never change, so a rerun inserts nothing. A null key part never
matches.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smogline.functions.timeparse import instant_literal, utc_date

SILVER_KEY = ["location_id", "sensor_id", "timestamp_casted"]


def landing_order() -> list[Column]:
    """Which row of a key wins: earliest landed file, then smallest value (NaN
    above every number, null last), then rows with a position, smallest
    latitude, smallest longitude; the text, file and record position only
    make the choice repeatable."""
    no_position = F.col("latitude").isNull() | F.col("longitude").isNull()
    return [
        F.col("landed_at"),
        F.col("measurement_value").isNull(),
        F.col("measurement_value"),
        no_position,
        F.col("latitude"),
        F.col("longitude"),
        F.col("utc_timestamp"),
        F.col("file_name"),
        F.col("record_pos"),
    ]


def first_per_key(rows: DataFrame, key: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per ``key``: the smallest by ``order``.

    Expressed as a grouped minimum of a struct, so every task reduces its own
    rows before the shuffle and a key repeated across many files costs one
    row per task -- also for a hot station.
    """
    keep = [c for c in rows.columns if c not in key]
    winner = F.min(
        F.struct(*[o.alias(f"_order{i}") for i, o in enumerate(order)], *[F.col(c) for c in keep])
    ).alias("_first")
    return rows.groupBy(*key).agg(winner).select(*key, *[F.col(f"_first.{c}").alias(c) for c in keep])


def with_key(rows: DataFrame, key: Sequence[str] = SILVER_KEY) -> DataFrame:
    """Rows whose key parts are all present."""
    cond = F.lit(True)
    for c in key:
        cond = cond & F.col(c).isNotNull()
    return rows.where(cond)


def without_key(rows: DataFrame, key: Sequence[str] = SILVER_KEY) -> DataFrame:
    """Rows with a null key part: they can never match, so they are set aside."""
    cond = F.lit(False)
    for c in key:
        cond = cond | F.col(c).isNull()
    return rows.where(cond)


def first_landed(silver: DataFrame) -> DataFrame:
    """One Silver row per key with all parts present, taken from the earliest-landed file."""
    return first_per_key(with_key(silver), SILVER_KEY, landing_order())


def _day_ranges(days: Sequence[dt.date]) -> list[tuple[dt.date, dt.date]]:
    """Sorted days merged into [first, end) runs of consecutive days."""
    runs: list[tuple[dt.date, dt.date]] = []
    for day in sorted(set(days)):
        if runs and runs[-1][1] == day:
            runs[-1] = (runs[-1][0], day + dt.timedelta(days=1))
        else:
            runs.append((day, day + dt.timedelta(days=1)))
    return runs


def gold_rows_for_days(gold: DataFrame, days: Sequence[dt.date]) -> DataFrame:
    """Gold rows whose reading falls on one of ``days`` (UTC), whatever date they are filed under.

    The filter is on the reading's instant, which the scan checks against
    row-group statistics, so files without such readings are skipped.
    """
    runs = _day_ranges(days)
    if not runs:
        return gold.limit(0)
    on_days = F.lit(False)
    for first, end in runs:
        on_days = on_days | (
            (F.col("utc_timestamp") >= instant_literal(f"{first.isoformat()}T00:00:00Z"))
            & (F.col("utc_timestamp") < instant_literal(f"{end.isoformat()}T00:00:00Z"))
        )
    return gold.where(on_days)


def unmatched(
    source: DataFrame,
    gold: DataFrame,
    instant_col: str = "timestamp_casted",
    days: Sequence[dt.date] | None = None,
) -> DataFrame:
    """Source rows whose (location_id, sensor_id, instant) no Gold row has.

    Only Gold's three key columns are read. ``days``, when the caller knows
    the UTC dates of the source's instants, restricts the Gold rows compared
    to those days (see :func:`gold_rows_for_days`); without it all of Gold
    is compared.
    """
    if days is not None:
        gold = gold_rows_for_days(gold, days)
    gold_keys = gold.select("location_id", "sensor_id", F.col("utc_timestamp").alias(instant_col))
    return source.join(gold_keys, ["location_id", "sensor_id", instant_col], "left_anti").select(*source.columns)


def to_gold(rows: DataFrame, as_of, instant_col: str = "timestamp_casted", keep: tuple[str, ...] = ()) -> DataFrame:
    """Map rows to Gold's columns: the instant, its UTC date and the load stamp ``as_of``.

    ``keep`` names extra columns to carry after Gold's eight.
    """
    return rows.select(
        "location_id",
        "sensor_id",
        "measurement_value",
        F.col(instant_col).alias("utc_timestamp"),
        "latitude",
        "longitude",
        utc_date(F.col(instant_col)).alias("ingest_date"),
        instant_literal(as_of).alias("last_updated"),
        *keep,
    )


def insertable(silver: DataFrame, gold: DataFrame, as_of, dedupe: bool = True, days=None) -> DataFrame:
    """The Gold rows an insert-only merge of ``silver`` adds.

    With ``dedupe`` (the default) one row per new key, from the
    earliest-landed file, and rows with a null key part are left out.
    Without it every unmatched row is inserted, repeats and null keys
    included, as a plain ``MERGE ... WHEN NOT MATCHED THEN INSERT`` does.
    """
    source = first_landed(silver) if dedupe else silver
    return to_gold(unmatched(source, gold, days=days), as_of)
