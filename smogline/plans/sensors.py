"""Queries over sensors' readings in time: settings in force, outages, hourly series, outliers and percentiles."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogline.functions.timeparse import instant_literal
from smogline.operators.percentiles import daily_summaries, described_values, percentiles, rank_errors
from smogline.operators.resampling import hourly_means, outliers
from smogline.operators.series import INSTANT, MICROS_PER_HOUR, sensor_readings, with_next, with_setting
from smogline.plans._inputs import table
from smogline.session import scratch_path

#: Default instant up to which readings are looked at.
AS_OF = "2024-03-25T00:00:00Z"
#: Default range of days, both included.
FIRST_DAY, LAST_DAY = "2024-01-01", "2024-03-24"
#: A sensor is silent when it misses this many of its intervals.
MISSED_INTERVALS = 3

_LOG = logging.getLogger(__name__)


def interval_in_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each Gold reading with the reporting interval its sensor was set to on that day."""
    gold = table(spark, data_dir, "gold_readings").select("location_id", *INSTANT, "measurement_value")
    found = with_setting(gold, table(spark, data_dir, "reporting_intervals"))
    return found.select(*gold.columns, "setting_id", "valid_from", "interval_s")


def outages(gold: DataFrame, intervals: DataFrame, as_of) -> DataFrame:
    """Silences longer than three of the sensor's intervals, up to ``as_of``.

    A silence lasts from a reading to the sensor's next one, or to the day on
    which the sensor is switched off. It has no end if neither comes by ``as_of``. The interval is that of the day on which it
    starts; on days when the sensor is off none does.
    """
    until = instant_literal(as_of)
    read = gold.where((F.col("utc_timestamp") <= until) & F.col("sensor_id").isNotNull()).select(*INSTANT).distinct()
    silences = with_setting(with_next(read), intervals).where("interval_s >= 1")
    switched_off = F.timestamp_seconds(F.unix_date("off_from") * F.lit(86_400).cast("long"))
    end = F.least("next.utc_timestamp", F.when(switched_off <= until, switched_off))
    micros = F.unix_micros(F.coalesce(end, until)) - F.unix_micros("utc_timestamp")
    return silences.where(micros > F.col("interval_s") * F.lit(MISSED_INTERVALS * 1_000_000).cast("long")).select(
        "sensor_id",
        F.col("utc_timestamp").alias("started_at"),
        end.alias("ended_at"),
        "interval_s",
        (micros / F.lit(MICROS_PER_HOUR)).alias("silent_hours"),
    )


def sensor_outages(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """The periods in which a sensor missed more than three of its reporting intervals."""
    return outages(table(spark, data_dir, "gold_readings"), table(spark, data_dir, "reporting_intervals"), as_of)


def hourly_series(
    spark: SparkSession, data_dir: str, first_day: str = FIRST_DAY, last_day: str = LAST_DAY
) -> DataFrame:
    """A regular hourly series of every sensor, with gaps of up to three hours bridged."""
    return hourly_means(sensor_readings(table(spark, data_dir, "gold_readings")), first_day, last_day)


def outlier_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings far from what their sensor measured in the hours around them."""
    return outliers(sensor_readings(table(spark, data_dir, "gold_readings")))


@dataclass(frozen=True)
class Percentiles:
    """Percentiles of a range of days, and how far they are from exact ones (computed when read)."""

    values: DataFrame
    errors: DataFrame


def summarised_percentiles(
    spark: SparkSession, gold: DataFrame, sensors: DataFrame, path: str, first_day: str, last_day: str
) -> Percentiles:
    """Store a summary per day at ``path`` and answer the range from these alone."""
    described = described_values(gold, sensors)
    daily_summaries(described).write.parquet(path)
    values = percentiles(spark.read.parquet(path), first_day, last_day)
    return Percentiles(values, rank_errors(values, described, first_day, last_day))


def value_percentiles(
    spark: SparkSession, data_dir: str, first_day: str = FIRST_DAY, last_day: str = LAST_DAY
) -> DataFrame:
    """Median and 95th percentile per pollutant; the largest error against exact ones is logged."""
    gold, sensors = table(spark, data_dir, "gold_readings"), table(spark, data_dir, "site_sensors")
    found = summarised_percentiles(spark, gold, sensors, scratch_path(spark, "day-summaries"), first_day, last_day)
    worst = found.errors.agg(F.max(F.greatest("median_error", "p95_error"))).first()[0]
    _LOG.info("Percentiles from %s to %s are off by %s of the values at most", first_day, last_day, worst)
    return found.values


INTERVAL_IN_FORCE_SQL = """
SELECT location_id, sensor_id, utc_timestamp, measurement_value, s.setting_id, s.valid_from, s.interval_s
FROM gold_readings g LEFT JOIN LATERAL (
  SELECT setting_id, valid_from, interval_s FROM reporting_intervals r
  WHERE r.sensor_id = g.sensor_id AND r.valid_from <= CAST(timezone('UTC', g.utc_timestamp) AS DATE)
  ORDER BY valid_from DESC, setting_id DESC LIMIT 1
) s ON true
"""

SENSOR_OUTAGES_SQL = """
WITH days AS (
  SELECT sensor_id, CAST(d AS DATE) AS day,
         (SELECT arg_max(coalesce(interval_s, 0), (valid_from, setting_id)) FROM reporting_intervals r
          WHERE r.sensor_id = s.sensor_id AND r.valid_from <= d) AS seconds
  FROM (SELECT DISTINCT sensor_id FROM gold_readings) s, generate_series(DATE '2023-12-01', DATE '2024-03-25', INTERVAL 1 DAY) t(d)
), silences AS (
  SELECT sensor_id, utc_timestamp AS started_at, CAST(timezone('UTC', utc_timestamp) AS DATE) AS day,
         lead(utc_timestamp) OVER (PARTITION BY sensor_id ORDER BY utc_timestamp) AS next_at
  FROM (SELECT DISTINCT sensor_id, utc_timestamp FROM gold_readings WHERE utc_timestamp <= TIMESTAMPTZ '2024-03-25 00:00:00+00')
), ended AS (
  SELECT s.*, d.seconds, least(next_at, (
    SELECT min(timezone('UTC', o.day::TIMESTAMP)) FROM days o WHERE o.sensor_id = s.sensor_id AND o.day > s.day AND coalesce(o.seconds, 0) < 1
  )) AS ended_at
  FROM silences s JOIN days d ON d.sensor_id = s.sensor_id AND d.day = s.day WHERE d.seconds >= 1
)
SELECT sensor_id, started_at, ended_at, seconds AS interval_s,
       (epoch_us(coalesce(ended_at, TIMESTAMPTZ '2024-03-25 00:00:00+00')) - epoch_us(started_at)) / 3600000000.0 AS silent_hours
FROM ended
WHERE epoch_us(coalesce(ended_at, TIMESTAMPTZ '2024-03-25 00:00:00+00')) - epoch_us(started_at) > 3000000::BIGINT * seconds
"""

_READINGS = """readings AS (
  SELECT sensor_id, utc_timestamp AS t, arg_min(measurement_value, (last_updated, measurement_value)) AS v
  FROM gold_readings WHERE isfinite(measurement_value) GROUP BY ALL
)"""

HOURLY_SERIES_SQL = f"""
WITH {_READINGS}, lines AS (
  SELECT *, lead(t) OVER w AS t2, lead(v) OVER w AS v2 FROM readings WINDOW w AS (PARTITION BY sensor_id ORDER BY t)
), hours AS (
  SELECT sensor_id, h AS hour, h + INTERVAL 1 HOUR AS hour_end FROM (SELECT DISTINCT sensor_id FROM readings),
       generate_series(TIMESTAMPTZ '2024-01-01 00:00:00+00', TIMESTAMPTZ '2024-03-24 23:00:00+00', INTERVAL 1 HOUR) g(h)
), counted AS (
  SELECT sensor_id, date_trunc('hour', t) AS hour, count(*) AS n, avg(v) AS plain FROM readings GROUP BY ALL
), parts AS (
  SELECT sensor_id, h AS hour, epoch_us(greatest(t, h)) - epoch_us(t) AS a, epoch_us(least(t2, h + INTERVAL 1 HOUR)) - epoch_us(t) AS b,
         v, (v2 - v) / (epoch_us(t2) - epoch_us(t)) AS slope
  FROM lines, LATERAL (SELECT unnest(generate_series(date_trunc('hour', t), t2, INTERVAL 1 HOUR)) AS h)
  WHERE t2 - t <= INTERVAL 3 HOUR
), known AS (
  SELECT sensor_id, hour, sum(b - a) AS us, sum((b - a) * (v + slope * (a + b) / 2)) AS area FROM parts WHERE b > a GROUP BY ALL
)
SELECT h.sensor_id, h.hour, coalesce(n, 0) AS readings, coalesce(us, 0) / 1e6::DOUBLE AS known_s, coalesce(area / us, plain) AS mean_value
FROM hours h LEFT JOIN counted c ON c.sensor_id = h.sensor_id AND c.hour = h.hour LEFT JOIN known k ON k.sensor_id = h.sensor_id AND k.hour = h.hour
"""

OUTLIER_READINGS_SQL = f"""
WITH {_READINGS}, near AS (
  SELECT *, list(v) OVER (PARTITION BY sensor_id ORDER BY t RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND INTERVAL 24 HOUR FOLLOWING) AS vs
  FROM readings
), middles AS (
  SELECT *, list_aggregate(vs, 'median') AS m FROM near WHERE len(vs) >= 5
), spreads AS (
  SELECT *, list_aggregate(list_transform(vs, lambda x: abs(x - m)), 'median') AS spread FROM middles
)
SELECT sensor_id, t AS utc_timestamp, v AS measurement_value, m AS median_value, spread
FROM spreads WHERE round(abs(v - m), 6) > round(6 * spread, 6)
"""
