"""Queries over Gold: what the dashboard shows and how Gold is profiled."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogline.operators import serving
from smogline.plans._inputs import table
from smogline.schema import GOLD_COLUMNS

#: Default run instant of the look-back queries.
LOOKBACK_AS_OF = "2024-03-20T00:00:00Z"
LOOKBACK_DAYS = 7
HISTORY_ROWS = 1000
NEWEST_ROWS = 100
SERIES_START = "2024-03-01T00:00:00Z"
SERIES_END = "2024-03-08T00:00:00Z"


def _gold(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "gold_readings")


def gold_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every Gold row and column, in Gold order."""
    return _gold(spark, data_dir).select(*GOLD_COLUMNS)


def total_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of Gold rows, repeats included."""
    return _gold(spark, data_dir).agg(F.count(F.lit(1)).alias("total_measurements"))


def unique_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact number of distinct sensors with a Gold measurement."""
    return _gold(spark, data_dir).agg(F.count_distinct("sensor_id").alias("unique_sensors"))


def mean_measurement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean Gold value, skipping missing and NaN values."""
    return _gold(spark, data_dir).agg(serving.mean_value(F.col("measurement_value")).alias("mean_measurement"))


def approx_unique_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cheap estimate of the number of distinct sensors."""
    return serving.approx_unique_sensors(_gold(spark, data_dir))


def map_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """One map point per Gold measurement with a position."""
    return serving.map_points(_gold(spark, data_dir))


def sensor_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """One newest-first time series per sensor."""
    return serving.sensor_series(_gold(spark, data_dir))


def sensor_series_arrays(
    spark: SparkSession, data_dir: str, start: str = SERIES_START, end: str = SERIES_END
) -> DataFrame:
    """Each sensor's readings in [start, end) as one newest-first array."""
    return serving.sensor_series_arrays(_gold(spark, data_dir), start, end)


def newest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """All of Gold with its position in newest-first order."""
    return serving.newest_first(_gold(spark, data_dir))


def newest_rows(spark: SparkSession, data_dir: str, n: int = NEWEST_ROWS) -> DataFrame:
    """The dashboard table: the ``n`` newest Gold rows."""
    return serving.newest_rows(_gold(spark, data_dir), n)


def latest_per_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest Gold reading of each sensor at each station."""
    return serving.latest_per_sensor(_gold(spark, data_dir))


def history_limit(spark: SparkSession, data_dir: str, n: int = HISTORY_ROWS) -> DataFrame:
    """Each station's newest ``n`` Gold readings."""
    return serving.history_limit(_gold(spark, data_dir), n)


def lookback_filter(
    spark: SparkSession, data_dir: str, as_of: str = LOOKBACK_AS_OF, days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Gold readings taken at or after ``as_of`` minus ``days``."""
    return serving.lookback(_gold(spark, data_dir).select(*GOLD_COLUMNS), as_of, days)


def station_lookback_history(
    spark: SparkSession,
    data_dir: str,
    as_of: str = LOOKBACK_AS_OF,
    days: int = LOOKBACK_DAYS,
    n: int = HISTORY_ROWS,
) -> DataFrame:
    """Each station's last ``days`` of readings before ``as_of``, at most ``n`` newest."""
    return serving.station_lookback_history(_gold(spark, data_dir), as_of, days, n)


def format_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station's mean reading as a two-decimal label with its unit."""
    return serving.station_means(_gold(spark, data_dir))


def mean_by_parameter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean readings per pollutant and unit."""
    return serving.mean_by_parameter(_gold(spark, data_dir), table(spark, data_dir, "site_sensors"))


def audit_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per Gold load with what it inserted."""
    return serving.load_audit(_gold(spark, data_dir))


def daily_partition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold profiled by partition date, with rows filed under another date than their reading's."""
    return serving.daily_partition_counts(_gold(spark, data_dir))


def station_freshness(
    spark: SparkSession, data_dir: str, as_of: str = LOOKBACK_AS_OF, stale_after_hours: float = 24.0
) -> DataFrame:
    """Which stations have gone quiet: newest reading, hours since, recent readings, stale flag."""
    return serving.station_freshness(table(spark, data_dir, "sites"), _gold(spark, data_dir), as_of, stale_after_hours)


def gold_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Natural keys held by more than one Gold row."""
    return serving.duplicate_keys(_gold(spark, data_dir))


# SQL stating the same results (DuckDB dialect, over views named after the input tables)
# stating what the Gold queries return.

# Tested as text: DuckDB folds isnan() to false from Parquet statistics, which leave NaN out.
_FINITE_VALUE = "CASE WHEN lower(CAST(measurement_value AS VARCHAR)) = 'nan' THEN NULL ELSE measurement_value END"
_NEWEST_ORDER = (
    "utc_timestamp DESC NULLS LAST, location_id, sensor_id, measurement_value, "
    "latitude NULLS LAST, longitude NULLS LAST, ingest_date, last_updated"
)
_GOLD_COLUMNS = "location_id, sensor_id, measurement_value, utc_timestamp, latitude, longitude, ingest_date, last_updated"

GOLD_SCAN_SQL = f"SELECT {_GOLD_COLUMNS} FROM gold_readings"

TOTAL_MEASUREMENTS_SQL = "SELECT count(*) AS total_measurements FROM gold_readings"

UNIQUE_SENSORS_SQL = "SELECT count(DISTINCT sensor_id) AS unique_sensors FROM gold_readings"

MEAN_MEASUREMENT_SQL = f"SELECT avg({_FINITE_VALUE}) AS mean_measurement FROM gold_readings"

MAP_POINTS_SQL = """
SELECT latitude, longitude, measurement_value FROM gold_readings
WHERE latitude IS NOT NULL AND longitude IS NOT NULL
"""

LOOKBACK_FILTER_SQL = f"""
SELECT {_GOLD_COLUMNS} FROM gold_readings
WHERE utc_timestamp >= TIMESTAMPTZ '2024-03-20 00:00:00+00' - INTERVAL 7 DAY
"""

NEWEST_FIRST_SQL = f"""
SELECT {_GOLD_COLUMNS}, row_number() OVER (ORDER BY {_NEWEST_ORDER}) AS pos FROM gold_readings
"""

NEWEST_ROWS_SQL = f"SELECT * FROM ({NEWEST_FIRST_SQL}) WHERE pos <= 100"

HISTORY_LIMIT_SQL = f"""
SELECT * FROM (
  SELECT {_GOLD_COLUMNS}, row_number() OVER (PARTITION BY location_id ORDER BY {_NEWEST_ORDER}) AS pos
  FROM gold_readings)
WHERE pos <= 1000
"""

STATION_LOOKBACK_HISTORY_SQL = f"""
SELECT * FROM (
  SELECT {_GOLD_COLUMNS}, row_number() OVER (PARTITION BY location_id ORDER BY {_NEWEST_ORDER}) AS pos
  FROM gold_readings
  WHERE utc_timestamp >= TIMESTAMPTZ '2024-03-20 00:00:00+00' - INTERVAL 7 DAY
    AND utc_timestamp <= TIMESTAMPTZ '2024-03-20 00:00:00+00')
WHERE pos <= 1000
"""

SENSOR_SERIES_SQL = """
SELECT sensor_id, utc_timestamp, measurement_value,
       row_number() OVER (PARTITION BY sensor_id ORDER BY utc_timestamp DESC NULLS LAST, measurement_value) AS series_pos
FROM gold_readings WHERE sensor_id IS NOT NULL
"""

LATEST_PER_SENSOR_SQL = """
SELECT location_id, sensor_id, utc_timestamp, measurement_value, latitude, longitude FROM (
  SELECT *, row_number() OVER (
    PARTITION BY location_id, sensor_id
    ORDER BY utc_timestamp DESC NULLS LAST, measurement_value NULLS LAST,
             (latitude IS NULL OR longitude IS NULL), latitude, longitude) AS rn
  FROM gold_readings WHERE location_id IS NOT NULL AND sensor_id IS NOT NULL)
WHERE rn = 1
"""

FORMAT_KPI_SQL = f"""
SELECT location_id, mean_value,
       CASE WHEN mean_value IS NOT NULL THEN printf('%.2f', mean_value) || ' µg/m³' END AS label
FROM (SELECT location_id, avg({_FINITE_VALUE}) AS mean_value
      FROM gold_readings WHERE location_id IS NOT NULL GROUP BY location_id)
"""

MEAN_BY_PARAMETER_SQL = f"""
SELECT parameter, unit, count(*) AS row_count, count(DISTINCT g.sensor_id) AS sensors,
       avg({_FINITE_VALUE}) AS mean_value
FROM gold_readings g
JOIN (SELECT sensor_id, lower(trim(parameter)) AS parameter,
             CASE WHEN trim(units) IN ('µg/m³', 'μg/m³', 'ug/m3') THEN 'µg/m³' ELSE trim(units) END AS unit
      FROM site_sensors) s ON g.sensor_id = s.sensor_id
GROUP BY parameter, unit
"""

AUDIT_TIMESTAMP_SQL = """
SELECT last_updated, count(*) AS row_count, count(DISTINCT sensor_id) AS sensors,
       min(utc_timestamp) AS first_reading, max(utc_timestamp) AS last_reading,
       (epoch_us(last_updated) - epoch_us(min(utc_timestamp))) / 3600000000.0 AS max_delay_hours
FROM gold_readings GROUP BY last_updated
"""

DAILY_PARTITION_COUNTS_SQL = """
SELECT ingest_date, count(*) AS row_count, count(DISTINCT sensor_id) AS sensors,
       count(*) FILTER (WHERE NOT coalesce(ingest_date = CAST(timezone('UTC', utc_timestamp) AS DATE), false))
         AS mismatched
FROM gold_readings GROUP BY ingest_date
"""

GOLD_DUPLICATE_KEYS_SQL = """
SELECT location_id, sensor_id, utc_timestamp, count(*) AS row_count,
       count(DISTINCT measurement_value) AS distinct_values
FROM gold_readings GROUP BY location_id, sensor_id, utc_timestamp HAVING count(*) > 1
"""

STATION_FRESHNESS_SQL = """
SELECT s.location_id, s.site_name, g.last_reading,
       (epoch_us(TIMESTAMPTZ '2024-03-20 00:00:00+00') - epoch_us(g.last_reading)) / 3600000000.0 AS hours_since_last,
       coalesce(g.recent_readings, 0) AS recent_readings,
       coalesce(g.recent_readings, 0) = 0 AS stale
FROM sites s
LEFT JOIN (
  SELECT location_id, max(utc_timestamp) AS last_reading,
         count(*) FILTER (WHERE utc_timestamp > TIMESTAMPTZ '2024-03-20 00:00:00+00' - INTERVAL 24 HOUR) AS recent_readings
  FROM gold_readings
  WHERE location_id IS NOT NULL AND utc_timestamp <= TIMESTAMPTZ '2024-03-20 00:00:00+00'
  GROUP BY location_id) g ON s.location_id = g.location_id
"""
