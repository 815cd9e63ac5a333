"""Regular hourly series and outliers from irregular readings."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogline.functions.timeparse import instant_literal
from smogline.operators.series import MICROS_PER_HOUR, with_next

#: Longest gap between two readings that a straight line bridges.
LONGEST_GAP_HOURS = 3
#: Hours before and after a reading that it is compared with, readings needed there, and spreads it may be off.
WINDOW_HOURS, MIN_NEIGHBOURS, MAX_SPREADS = 24, 5, 6
#: Days of a sensor that are searched for outliers together.
_BLOCK_DAYS = 5
_DECIMALS = 6
#: Hours of sensors that one task adds up, which bounds its memory.
_HOURS_PER_TASK = 1_000_000


def hourly_means(readings: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """One row per hour of the range and sensor: readings in it, seconds with a known value and the mean over them.

    ``readings`` holds sensor_id, utc_timestamp and measurement_value, one row per sensor and instant. Between two of a sensor's readings
    at most three hours apart its value runs in a straight line. Each hour adds up its own part of
    such lines, so nothing but small sums is shuffled. Without any, the mean is that of the hour's readings.
    The number of tasks grows with that of sensors and hours.
    """
    start = F.unix_micros(instant_literal(f"{first_day}T00:00:00Z"))
    end = F.unix_micros(instant_literal(f"{last_day}T00:00:00Z")) + 24 * MICROS_PER_HOUR
    hour = F.lit(MICROS_PER_HOUR)
    at, value = F.unix_micros("utc_timestamp"), F.col("measurement_value")
    none = {"known": F.lit(0).cast("long"), "area": F.lit(0.0), "readings": F.lit(0).cast("long"), "total": F.lit(0.0)}

    def part(df: DataFrame, **sums) -> DataFrame:
        return df.select("sensor_id", "hour", *(c.alias(name) for name, c in (none | sums).items()))

    inside = readings.where((at >= start) & (at < end)).withColumn("hour", F.floor(at / hour))
    counted = part(inside, readings=F.lit(1).cast("long"), total=value)

    lines = with_next(readings).select(
        "sensor_id", at.alias("a"), value.alias("u"), F.unix_micros("next.utc_timestamp").alias("b"), F.col("next.measurement_value").alias("v")
    )
    lines = lines.where(
        (F.col("b") - F.col("a") <= LONGEST_GAP_HOURS * MICROS_PER_HOUR) & (F.col("b") > start) & (F.col("a") < end)
    )
    last = F.floor((F.col("b") - 1) / hour)
    pieces = lines.withColumn("hour", F.explode(F.sequence(F.floor(F.col("a") / hour), last)))
    left, right = F.greatest("a", F.col("hour") * hour), F.least("b", (F.col("hour") + 1) * hour)
    middle = (left - F.col("a") + right - F.col("a")) / 2 / (F.col("b") - F.col("a"))
    height = F.col("u") * (1 - middle) + F.col("v") * middle
    known = part(pieces, known=right - left, area=(right - left) * height)

    hours = F.explode(F.sequence(F.floor(start / hour), F.floor(end / hour) - 1)).alias("hour")
    sensors = readings.select("sensor_id").distinct()
    days = (date.fromisoformat(last_day) - date.fromisoformat(first_day)).days + 1
    tasks = max(readings.sparkSession.sparkContext.defaultParallelism, -(-sensors.count() * 24 * days // _HOURS_PER_TASK))
    # A given number of partitions is kept, where few small rows would be put into one task before they become many.
    grid = part(sensors.repartition(tasks, "sensor_id").select("sensor_id", hours))
    parts = counted.unionAll(known).unionAll(grid).repartition(tasks, "sensor_id", "hour")
    sums = parts.groupBy("sensor_id", "hour").agg(*(F.sum(c).alias(c) for c in none))
    mean = F.when(F.col("known") > 0, F.col("area") / F.col("known")).otherwise(F.try_divide("total", "readings"))
    return sums.where(F.col("hour").between(F.floor(start / hour), F.floor(end / hour) - 1)).select(
        "sensor_id",
        F.timestamp_micros(F.col("hour") * hour).alias("hour"),
        "readings",
        (F.col("known") / 1_000_000).alias("known_s"),
        mean.alias("mean_value"),
    )


def outliers(readings: DataFrame) -> DataFrame:
    """Readings far from the median of their sensor's readings within a day before and after.

    ``readings`` holds sensor_id, utc_timestamp and measurement_value, one row per sensor and instant. Returns those off by more
    than six times the spread (the median distance from the median), with both. Windows of fewer than five readings judge none.

    A sensor's days are searched in blocks. Each also gets the readings of a day on either
    side, so blocks don't need each other and a busy sensor is spread over many tasks.
    """
    block = F.lit(_BLOCK_DAYS * 24 * MICROS_PER_HOUR)
    at, reach = F.unix_micros("utc_timestamp"), F.lit(WINDOW_HOURS * MICROS_PER_HOUR)
    near = F.sequence(F.floor((at - reach) / block), F.floor((at + reach) / block))
    placed = readings.select("sensor_id", F.explode(near).alias("block"), at.alias("at"), F.col("measurement_value").alias("value"))
    in_order = placed.repartition("sensor_id", "block").sortWithinPartitions("sensor_id", "block", "at")
    kind = readings.schema["sensor_id"].dataType.simpleString()
    found = in_order.mapInArrow(_find_outliers, f"sensor_id {kind}, at long, measurement_value double, median_value double, spread double")
    return found.select("sensor_id", F.timestamp_micros("at").alias("utc_timestamp"), "measurement_value", "median_value", "spread")


def _find_outliers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Outliers of each block, from rows in the order of sensor, block and time."""
    names = ["sensor_id", "at", "measurement_value", "median_value", "spread"]
    key, instants, values = None, [], []
    for batch in batches:
        found = []
        for sensor, block, at, value in zip(*(batch[c].to_pylist() for c in ("sensor_id", "block", "at", "value"))):
            if (sensor, block) != key:
                found += _of_block(key, instants, values)
                key, instants, values = (sensor, block), [], []
            instants.append(at)
            values.append(value)
        kind = batch["sensor_id"].type
        yield _as_batch(found, names, kind)
    if key:
        yield _as_batch(_of_block(key, instants, values), names, kind)


def _as_batch(rows: list[tuple], names: list[str], kind: pa.DataType) -> pa.RecordBatch:
    kinds = [kind, pa.int64(), pa.float64(), pa.float64(), pa.float64()]
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)], names)


def _of_block(key: tuple | None, instants: list[int], values: list[float]) -> list[tuple]:
    """Outliers among a block's own readings; the others only fill its windows, kept as a sorted list."""
    found, window, first, after = [], [], 0, 0
    reach, block = WINDOW_HOURS * MICROS_PER_HOUR, _BLOCK_DAYS * 24 * MICROS_PER_HOUR
    for at, value in zip(instants, values):
        if at // block != key[1]:
            continue
        while after < len(instants) and instants[after] <= at + reach:
            insort(window, values[after])
            after += 1
        while instants[first] < at - reach:
            del window[bisect_left(window, values[first])]
            first += 1
        if len(window) >= MIN_NEIGHBOURS:
            half = len(window) // 2
            middle = window[half] if len(window) % 2 else (window[half - 1] + window[half]) / 2
            spread = _median_distance(window, middle)
            if round(abs(value - middle), _DECIMALS) > round(MAX_SPREADS * spread, _DECIMALS):
                found.append((key[0], at, value, middle, spread))
    return found


def _median_distance(window: list[float], middle: float) -> float:
    """The median of the sorted values' distances from ``middle``."""

    def nearest(n: int) -> float:
        """The distance of the ``n``-th nearest value: the nearest ones stand side by side."""
        low, high = 0, len(window) - n
        while low < high:
            cut = (low + high) // 2
            if middle - window[cut] > window[cut + n] - middle:
                low = cut + 1
            else:
                high = cut
        return max(middle - window[low], window[low + n - 1] - middle)

    half = len(window) // 2
    return nearest(half + 1) if len(window) % 2 else (nearest(half) + nearest(half + 1)) / 2
