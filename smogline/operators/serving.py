"""Datasets served from Gold: headline figures, map points, series, newest rows and profiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smogline.functions.text import MASS_CONCENTRATION_UNIT, kpi_label
from smogline.functions.timeparse import instant_literal, utc_date
from smogline.operators.ranking import number_in_order, top_n_per_group
from smogline.operators.sizing import broadcast_if_small
from smogline.schema import GOLD_COLUMNS, KEY

HOURS = 3_600_000_000.0  # microseconds per hour


def finite_or_null(value: Column) -> Column:
    """The value, with NaN turned into null so that averages skip it."""
    return F.nanvl(value, F.lit(None).cast("double"))


def mean_value(value: Column) -> Column:
    """Arithmetic mean skipping null and NaN; null when nothing is left."""
    return F.avg(finite_or_null(value))


def headline_figures(gold: DataFrame) -> DataFrame:
    """The dashboard's three figures in one pass: rows, distinct sensors, mean value and its label."""
    figures = gold.agg(
        F.count(F.lit(1)).alias("total_measurements"),
        F.count_distinct("sensor_id").alias("unique_sensors"),
        mean_value(F.col("measurement_value")).alias("mean_measurement"),
    )
    return figures.withColumn("mean_label", kpi_label(F.col("mean_measurement")))


def map_points(gold: DataFrame) -> DataFrame:
    """One point per measurement with a position: latitude, longitude, measurement_value."""
    return gold.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        "latitude", "longitude", "measurement_value"
    )


def newest_order() -> list[Column]:
    """The dashboard's table order: newest reading first, then the remaining columns ascending."""
    return [
        F.col("utc_timestamp").desc_nulls_last(),
        F.col("location_id").asc(),
        F.col("sensor_id").asc(),
        F.col("measurement_value").asc(),
        F.col("latitude").asc_nulls_last(),
        F.col("longitude").asc_nulls_last(),
        F.col("ingest_date").asc(),
        F.col("last_updated").asc(),
    ]


def newest_first(gold: DataFrame) -> DataFrame:
    """Every Gold row with ``pos``, its position in :func:`newest_order`."""
    return number_in_order(gold.select(*GOLD_COLUMNS), newest_order()).select(*GOLD_COLUMNS, "pos")


def newest_rows(gold: DataFrame, n: int = 100) -> DataFrame:
    """The first ``n`` rows of :func:`newest_order` with ``pos`` 1..n (a top-n, not a full sort)."""
    top = gold.select(*GOLD_COLUMNS).orderBy(*newest_order()).limit(n)
    # numbering at most n rows in one task is bounded work
    pos = F.row_number().over(Window.orderBy(*newest_order())).cast("long")
    return top.withColumn("pos", pos).select(*GOLD_COLUMNS, "pos")


def sensor_series(gold: DataFrame) -> DataFrame:
    """One time series per sensor, newest first: sensor_id, utc_timestamp, measurement_value, series_pos."""
    points = gold.where(F.col("sensor_id").isNotNull()).select("sensor_id", "utc_timestamp", "measurement_value")
    order = [F.col("utc_timestamp").desc_nulls_last(), F.col("measurement_value").asc()]
    return number_in_order(points, order, ["sensor_id"], "series_pos")


def sensor_series_arrays(gold: DataFrame, start, end) -> DataFrame:
    """Each sensor's readings in [start, end) as one newest-first array, with its length ``n``."""
    in_range = gold.where(
        F.col("sensor_id").isNotNull()
        & (F.col("utc_timestamp") >= instant_literal(start))
        & (F.col("utc_timestamp") < instant_literal(end))
    )
    entry = F.struct(
        (-F.unix_micros("utc_timestamp")).alias("newest"),
        F.col("measurement_value").isNull().alias("missing"),
        F.col("measurement_value").alias("value_order"),
        F.col("utc_timestamp"),
        F.col("measurement_value"),
    )
    grouped = in_range.groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("n"), F.sort_array(F.collect_list(entry)).alias("_entries")
    )
    series = F.transform(
        "_entries",
        lambda e: F.struct(e["utc_timestamp"].alias("utc_timestamp"), e["measurement_value"].alias("measurement_value")),
    )
    return grouped.select("sensor_id", "n", series.alias("series"))


def latest_per_sensor(gold: DataFrame) -> DataFrame:
    """Newest reading of each (location_id, sensor_id): ties by smallest value (NaN last),
    then rows with a position, smallest latitude, smallest longitude.

    A grouped minimum, reduced in every task before the shuffle.
    """
    rows = gold.where(F.col("location_id").isNotNull() & F.col("sensor_id").isNotNull())
    no_position = F.col("latitude").isNull() | F.col("longitude").isNull()
    first = F.min(
        F.struct(
            F.col("utc_timestamp").isNull().alias("no_time"),
            (-F.unix_micros("utc_timestamp")).alias("newest"),
            F.col("measurement_value").isNull().alias("missing"),
            F.col("measurement_value"),
            no_position.alias("no_position"),
            F.col("latitude"),
            F.col("longitude"),
            F.col("utc_timestamp"),
        )
    ).alias("m")
    return rows.groupBy("location_id", "sensor_id").agg(first).select(
        "location_id",
        "sensor_id",
        F.col("m.utc_timestamp").alias("utc_timestamp"),
        F.col("m.measurement_value").alias("measurement_value"),
        F.col("m.latitude").alias("latitude"),
        F.col("m.longitude").alias("longitude"),
    )


def station_history_order(with_location: bool = True) -> list[Column]:
    cols = [F.col("utc_timestamp").desc_nulls_last()]
    if with_location:
        cols.append(F.col("location_id").asc())
    return cols + [
        F.col("sensor_id").asc(),
        F.col("measurement_value").asc(),
        F.col("latitude").asc_nulls_last(),
        F.col("longitude").asc_nulls_last(),
        F.col("ingest_date").asc(),
        F.col("last_updated").asc(),
    ]


def history_limit(gold: DataFrame, n: int = 1000) -> DataFrame:
    """Each station's newest ``n`` rows with ``pos``."""
    return top_n_per_group(gold.select(*GOLD_COLUMNS), ["location_id"], station_history_order(), n).select(
        *GOLD_COLUMNS, F.col("pos").cast("long")
    )


def lookback(gold: DataFrame, as_of, days: int = 7, bounded: bool = False) -> DataFrame:
    """Rows read at or after ``as_of - days`` (and, when ``bounded``, not after ``as_of``)."""
    start = instant_literal(as_of) - F.make_dt_interval(F.lit(days))
    cond = F.col("utc_timestamp") >= start
    if bounded:
        cond = cond & (F.col("utc_timestamp") <= instant_literal(as_of))
    return gold.where(cond)


def station_lookback_history(gold: DataFrame, as_of, days: int = 7, n: int = 1000) -> DataFrame:
    """Each station's readings of the ``days`` before ``as_of``, at most ``n`` newest, with ``pos``."""
    recent = lookback(gold.select(*GOLD_COLUMNS), as_of, days, bounded=True)
    return top_n_per_group(recent, ["location_id"], station_history_order(False), n).select(
        *GOLD_COLUMNS, F.col("pos").cast("long")
    )


def station_means(gold: DataFrame, unit: str = MASS_CONCENTRATION_UNIT) -> DataFrame:
    """Per station: mean_value (null and NaN skipped) and its two-decimal label with ``unit``."""
    means = gold.where(F.col("location_id").isNotNull()).groupBy("location_id").agg(
        mean_value(F.col("measurement_value")).alias("mean_value")
    )
    return means.withColumn("label", kpi_label(F.col("mean_value"), unit))


#: Spellings of micrograms per cubic metre that mean the same unit: micro sign, Greek mu, ASCII.
MICROGRAM_SPELLINGS = ["µg/m³", "μg/m³", "ug/m3"]


def normalised_unit(units: Column) -> Column:
    trimmed = F.trim(units)
    return F.when(trimmed.isin(*MICROGRAM_SPELLINGS), F.lit(MASS_CONCENTRATION_UNIT)).otherwise(trimmed)


def mean_by_parameter(gold: DataFrame, sensors: DataFrame) -> DataFrame:
    """Readings averaged per pollutant (trimmed, lower-cased) and unit (one spelling for µg/m³)."""
    described = sensors.select(
        "sensor_id",
        F.lower(F.trim("parameter")).alias("parameter"),
        normalised_unit(F.col("units")).alias("unit"),
    )
    joined = gold.select("sensor_id", "measurement_value").join(broadcast_if_small(described), "sensor_id")
    return joined.groupBy("parameter", "unit").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("sensor_id").alias("sensors"),
        mean_value(F.col("measurement_value")).alias("mean_value"),
    )


def load_audit(gold: DataFrame) -> DataFrame:
    """One row per load stamp: rows, sensors, first and last reading, hours from first reading to load."""
    per_load = gold.groupBy("last_updated").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("sensor_id").alias("sensors"),
        F.min("utc_timestamp").alias("first_reading"),
        F.max("utc_timestamp").alias("last_reading"),
    )
    delay = (F.unix_micros("last_updated") - F.unix_micros("first_reading")) / F.lit(HOURS)
    return per_load.withColumn("max_delay_hours", delay.cast("double"))


def daily_partition_counts(gold: DataFrame) -> DataFrame:
    """Per partition date: rows, sensors, and rows whose date is not the UTC date of their reading."""
    agrees = F.coalesce(F.col("ingest_date") == utc_date(F.col("utc_timestamp")), F.lit(False))
    return gold.groupBy("ingest_date").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("sensor_id").alias("sensors"),
        F.count_if(~agrees).alias("mismatched"),
    )


def duplicate_keys(gold: DataFrame) -> DataFrame:
    """Natural keys held by more than one row, with how many rows and distinct values."""
    per_key = gold.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("measurement_value").alias("distinct_values"),
    )
    return per_key.where(F.col("row_count") > 1)


def approx_unique_sensors(gold: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct sensors (relative standard deviation ``rsd``)."""
    return gold.agg(F.approx_count_distinct("sensor_id", rsd).cast("double").alias("unique_sensors_estimate"))


def station_freshness(sites: DataFrame, gold: DataFrame, as_of, stale_after_hours: float = 24.0) -> DataFrame:
    """Per station: its newest Gold reading up to ``as_of``, hours since then, readings in
    the ``stale_after_hours`` before ``as_of``, and whether it has gone quiet (none in that
    window, or no reading at all).

    Gold is reduced to one row per station before it meets the station list.
    """
    until = instant_literal(as_of)
    window_start = until - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(stale_after_hours * 3600))
    seen = gold.where(F.col("location_id").isNotNull() & (F.col("utc_timestamp") <= until))
    per_station = seen.groupBy("location_id").agg(
        F.max("utc_timestamp").alias("last_reading"),
        F.count_if(F.col("utc_timestamp") > window_start).alias("recent_readings"),
    )
    joined = sites.select("location_id", "site_name").join(per_station, "location_id", "left")
    hours = (F.unix_micros(until) - F.unix_micros("last_reading")) / F.lit(HOURS)
    recent = F.coalesce(F.col("recent_readings"), F.lit(0)).cast("long")
    return joined.select(
        "location_id",
        "site_name",
        "last_reading",
        hours.cast("double").alias("hours_since_last"),
        recent.alias("recent_readings"),
        (recent == 0).alias("stale"),
    )
