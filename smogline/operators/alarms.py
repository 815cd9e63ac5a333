"""Alarms for sensors whose 24-hour mean exceeds a limit.

A reading is high when the mean of its sensor's readings from less than 24 hours before it up to
itself exceeds the limit. An alarm lasts from a high reading to the next one that isn't, or
until 24 hours pass without any reading. Sensors are worked on in slices of a day (see
:mod:`smogline.operators.series`), so a busy sensor is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smogline.functions.text import MASS_CONCENTRATION_UNIT
from smogline.functions.timeparse import utc_date
from smogline.operators.series import INSTANT, finite, with_next
from smogline.operators.serving import normalised_unit
from smogline.operators.sizing import broadcast_if_small

#: Greatest 24-hour mean of each kind of dust, in micrograms per cubic metre.
DUST_LIMITS = {"pm25": 15.0, "pm10": 45.0}
_DAY_MICROS = 86_400_000_000
#: Means are compared to this many decimals, so that rounding errors raise no alarm.
_DECIMALS = 6


def dust_readings(gold: DataFrame, sensors: DataFrame, limits: dict[str, float] | None = None) -> DataFrame:
    """Finite readings of the sensors that measure dust by mass, with parameter and limit."""
    parameter = F.lower(F.trim("parameter"))
    limit = F.coalesce(*(F.when(parameter == p, F.lit(x)) for p, x in (limits or DUST_LIMITS).items()))
    dust = sensors.where(limit.isNotNull() & (normalised_unit(F.col("units")) == MASS_CONCENTRATION_UNIT))
    dust = dust.select("sensor_id", parameter.alias("parameter"), limit.alias("limit"))
    usable = gold.where(finite(F.col("measurement_value"))).select(*INSTANT, "measurement_value", "last_updated")
    return usable.join(broadcast_if_small(dust), "sensor_id")


def _with_daily_mean(readings: DataFrame) -> DataFrame:
    """Readings with ``mean``, over the 24 hours that end with each.

    Every reading also goes to the next day's slice, which needs it. Sums run from the slice's start and are
    subtracted, so their cost doesn't depend on how many readings 24 hours hold.
    """
    day = utc_date(F.col("utc_timestamp"))
    sliced = readings.withColumn("_day", F.explode(F.array(day, F.date_add(day, 1)))).withColumn("_at", F.unix_micros("utc_timestamp"))
    in_slice = Window.partitionBy("sensor_id", "_day").orderBy("_at")
    so_far, too_old = (in_slice.rangeBetween(Window.unboundedPreceding, end) for end in (0, -_DAY_MICROS))

    def recent(total: Column) -> Column:
        return total.over(so_far) - F.coalesce(total.over(too_old), F.lit(0))

    mean = recent(F.sum("measurement_value")) / recent(F.count(F.lit(1)))
    return sliced.withColumn("mean", mean).where(F.col("_day") == day).select(*readings.columns, "mean")


def find_alarms(readings: DataFrame, since: Column | None = None) -> DataFrame:
    """One row per alarm: sensor_id, parameter, opened_at, closes_at, high_readings and peak_mean.

    ``readings`` holds sensor_id, utc_timestamp, measurement_value, parameter and limit, one row per
    sensor and instant. Those before ``since`` only count for means. ``closes_at`` is when the
    alarm ends if no further reading comes.
    """
    judged = _with_daily_mean(readings).withColumn("high", F.round("mean", _DECIMALS) > F.col("limit"))
    judged = judged.where(since <= F.col("utc_timestamp")) if since is not None else judged
    row = with_next(judged.select(*INSTANT, "parameter", "mean", "high"))
    silent_from = F.timestamp_micros(F.unix_micros("utc_timestamp") + _DAY_MICROS)
    goes_on = F.coalesce(F.col("next.high") & (F.col("next.utc_timestamp") < silent_from), F.lit(False))
    end = F.struct("utc_timestamp", F.least("next.utc_timestamp", silent_from).alias("closes_at"))
    high = row.where("high").select(*INSTANT, "parameter", "mean", F.when(~goes_on, end).alias("_end"))
    # A high reading belongs to the alarm that ends with the first such end from there on.
    sliced = high.withColumn("_day", utc_date(F.col("utc_timestamp")))
    backwards = Window.partitionBy("sensor_id", "_day").orderBy(F.desc("utc_timestamp")).rowsBetween(Window.unboundedPreceding, 0)
    days = sliced.groupBy("sensor_id", "_day").agg(F.min("_end").alias("_ends"))
    later = Window.partitionBy("sensor_id").orderBy(F.desc("_day")).rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("sensor_id", "_day", F.min("_ends").over(later).alias("_later"))
    ends = sliced.withColumn("_own", F.min("_end").over(backwards)).join(days, ["sensor_id", "_day"])
    return (
        ends.groupBy("sensor_id", "parameter", F.coalesce("_own", "_later").alias("_alarm"))
        .agg(F.min("utc_timestamp").alias("opened_at"), F.count(F.lit(1)).alias("high_readings"), F.max("mean").alias("peak_mean"))
        .select("sensor_id", "parameter", "opened_at", F.col("_alarm.closes_at").alias("closes_at"), "high_readings", "peak_mean")
    )


def as_seen_at(alarms: DataFrame, instant: Column) -> DataFrame:
    """Alarms as known at ``instant``: time alone has closed those of silent sensors, others have no closed_at yet."""
    closed = F.when(F.col("closes_at") <= instant, F.col("closes_at"))
    return alarms.select("sensor_id", "parameter", "opened_at", closed.alias("closed_at"), "high_readings", "peak_mean")
