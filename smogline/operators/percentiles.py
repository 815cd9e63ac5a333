"""Percentiles per pollutant for any range of days, from one stored summary per day.

A summary is a KLL quantile sketch: a few thousand of the day's values, chosen so that
ranks stay within a small error, also after merging any number of days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogline.functions.timeparse import utc_date
from smogline.operators.serving import normalised_unit
from smogline.operators.sizing import broadcast_if_small

#: Size of a sketch. Ranks are then off by less than a third of a per cent.
SKETCH_SIZE = 1_000
MEDIAN, HIGH = 0.5, 0.95
_GROUP = ["parameter", "unit"]


def described_values(gold: DataFrame, sensors: DataFrame) -> DataFrame:
    """Every value that isn't NaN, with its UTC day and its sensor's parameter and unit, each in one spelling."""
    described = sensors.select("sensor_id", F.lower(F.trim("parameter")).alias("parameter"), normalised_unit(F.col("units")).alias("unit"))
    value = F.col("measurement_value")
    values = gold.where(value.isNotNull() & ~F.isnan(value)).select("sensor_id", utc_date(F.col("utc_timestamp")).alias("day"), value.alias("value"))
    return values.join(broadcast_if_small(described), "sensor_id").select("day", *_GROUP, "value")


def daily_summaries(values: DataFrame) -> DataFrame:
    """One row per day, parameter and unit: the number of values and their sketch."""
    sketch = F.kll_sketch_agg_double("value", SKETCH_SIZE)
    return values.groupBy("day", *_GROUP).agg(F.count(F.lit(1)).alias("readings"), sketch.alias("sketch"))


def percentiles(summaries: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """Readings, median and 95th percentile of a range of days (both included), from its summaries alone."""
    in_range = summaries.where(F.col("day").between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date")))
    merged = in_range.groupBy(*_GROUP).agg(F.sum("readings").alias("readings"), F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"))
    found = {name: F.kll_sketch_get_quantile_double("sketch", F.lit(q)) for name, q in (("median", MEDIAN), ("p95", HIGH))}
    return merged.select(*_GROUP, "readings", *(c.alias(name) for name, c in found.items()))


def rank_errors(found: DataFrame, values: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """How far the given percentiles are from exact ones, as a share of the group's values.

    A value's error is 0 when it is an exact percentile: no more than that share of the values lies below it, and no less is not above it.
    """
    in_range = values.where(F.col("day").between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date")))
    joined = in_range.join(broadcast_if_small(found.select(*_GROUP, "median", "p95")), _GROUP)
    errors = {}
    for name, q in (("median", MEDIAN), ("p95", HIGH)):
        below, not_above = F.avg((F.col("value") < F.col(name)).cast("double")), F.avg((F.col("value") <= F.col(name)).cast("double"))
        errors[name] = F.greatest(F.lit(0.0), below - q, q - not_above).alias(f"{name}_error")
    return joined.groupBy(*_GROUP).agg(*errors.values())
