"""Dust alarms over all of Gold at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogline.functions.timeparse import instant_literal
from smogline.operators.alarms import as_seen_at, dust_readings, find_alarms
from smogline.operators.merge import first_per_key
from smogline.operators.series import INSTANT
from smogline.plans._inputs import table
from smogline.plans.sensors import AS_OF


def dust_alarms(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Every alarm up to ``as_of``, as the stream of :mod:`smogline.streaming.alarm_stream` finds them."""
    until = instant_literal(as_of)
    gold = table(spark, data_dir, "gold_readings").where(F.col("utc_timestamp") <= until)
    readings = dust_readings(gold, table(spark, data_dir, "site_sensors"))
    return as_seen_at(find_alarms(first_per_key(readings, INSTANT, [F.col("last_updated"), F.col("measurement_value")])), until)


DUST_ALARMS_SQL = """
WITH dust AS (
  SELECT sensor_id, lower(trim(parameter)) AS parameter, CASE lower(trim(parameter)) WHEN 'pm25' THEN 15 ELSE 45 END AS max_mean
  FROM site_sensors WHERE lower(trim(parameter)) IN ('pm25', 'pm10') AND trim(units) IN ('µg/m³', 'μg/m³', 'ug/m3')
), readings AS (
  SELECT sensor_id, parameter, max_mean, utc_timestamp AS t, arg_min(measurement_value, (last_updated, measurement_value)) AS v
  FROM gold_readings JOIN dust USING (sensor_id)
  WHERE isfinite(measurement_value) AND utc_timestamp <= TIMESTAMPTZ '2024-03-25 00:00:00+00' GROUP BY ALL
), means AS (
  SELECT *, avg(v) OVER (PARTITION BY sensor_id ORDER BY t
                         RANGE BETWEEN INTERVAL '23 hours 59 minutes 59.999999 seconds' PRECEDING AND CURRENT ROW) AS mean
  FROM readings
), judged AS (
  SELECT *, round(mean, 6) > max_mean AS high FROM means
), neighbours AS (
  SELECT *, lag(high) OVER w AND lag(t) OVER w > t - INTERVAL 24 HOUR AS goes_on, lead(t) OVER w AS next_t
  FROM judged WINDOW w AS (PARTITION BY sensor_id ORDER BY t)
), numbered AS (
  SELECT *, count(*) FILTER (WHERE high AND NOT coalesce(goes_on, false)) OVER (PARTITION BY sensor_id ORDER BY t) AS alarm
  FROM neighbours
), alarms AS (
  SELECT sensor_id, parameter, min(t) AS opened_at, least(arg_max(coalesce(next_t, 'infinity'), t), max(t) + INTERVAL 24 HOUR) AS closes_at,
         count(*) AS high_readings, max(mean) AS peak_mean
  FROM numbered WHERE high GROUP BY sensor_id, parameter, alarm
)
SELECT sensor_id, parameter, opened_at, CASE WHEN closes_at <= TIMESTAMPTZ '2024-03-25 00:00:00+00' THEN closes_at END AS closed_at,
       high_readings, peak_mean
FROM alarms
"""
