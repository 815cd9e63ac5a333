"""Station queries: the station list, selection by distance, request paths and readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogline.functions.text import request_path
from smogline.functions.timeparse import parse_instant
from smogline.operators.contract import accepted_records
from smogline.operators.merge import first_per_key
from smogline.operators.sizing import broadcast_if_small
from smogline.operators.stations import (
    CITY_CENTRE,
    SEARCH_RADIUS_M,
    STATIONS_PER_RUN,
    lowest_ids,
    readings_of,
    within_radius,
)
from smogline.plans._inputs import table

#: Base of the measurement API the request paths point at.
DEFAULT_API_BASE = "https://air-api.invalid/v3"


def station_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The station list with the positions radius selection needs, unchanged."""
    return table(spark, data_dir, "sites").select("location_id", "site_name", "latitude", "longitude")


def station_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every station id, as the extraction takes them: no validation, filter or de-duplication."""
    return table(spark, data_dir, "sites").select("location_id")


def radius_filter(
    spark: SparkSession,
    data_dir: str,
    centre: tuple[float, float] = CITY_CENTRE,
    radius_m: float = SEARCH_RADIUS_M,
) -> DataFrame:
    """Stations within ``radius_m`` of ``centre`` with their distance in metres."""
    return within_radius(table(spark, data_dir, "sites"), centre, radius_m)


def station_limit(spark: SparkSession, data_dir: str, n: int = STATIONS_PER_RUN) -> DataFrame:
    """At most ``n`` stations near the centre, the lowest ids, numbered."""
    return lowest_ids(within_radius(table(spark, data_dir, "sites")), n)


def request_url(spark: SparkSession, data_dir: str, base: str = DEFAULT_API_BASE) -> DataFrame:
    """Each station's latest-readings and history request paths."""
    sites = table(spark, data_dir, "sites")
    return sites.select(
        "location_id",
        request_path(base, F.col("location_id"), "latest").alias("latest_url"),
        request_path(base, F.col("location_id"), "measurements").alias("history_url"),
    )


def station_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold readings of the stations selected by distance."""
    stations = within_radius(table(spark, data_dir, "sites"))
    return readings_of(table(spark, data_dir, "gold_readings"), stations)


def latest_station_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station near the centre and sensor: the newest accepted reading among saved responses.

    Ties on the instant go to the latest request, then the greatest
    response id, then the first item.
    """
    stations = within_radius(table(spark, data_dir, "sites")).select("location_id")
    items = accepted_records(table(spark, data_dir, "api_responses"), ["response_id", "requested_at"])
    items = items.join(broadcast_if_small(stations), "location_id", "left_semi")
    items = items.withColumn("instant", parse_instant(F.col("utc_timestamp"))).where(F.col("instant").isNotNull())
    order = [
        -F.unix_micros("instant"),
        -F.unix_micros("requested_at"),
        -F.col("response_id"),
        F.col("item_pos"),
    ]
    newest = first_per_key(items, ["location_id", "sensor_id"], order)
    return newest.select(
        "location_id",
        "sensor_id",
        F.col("instant").alias("utc_timestamp"),
        "measurement_value",
        "latitude",
        "longitude",
    )


# SQL stating the same results (DuckDB dialect, over views named after the input tables)
# stating what the station queries return.

HAVERSINE_SQL = (
    "2 * 6371008.8 * asin(sqrt(least(1, pow(sin(radians(latitude - (-22.9068)) / 2), 2)"
    " + cos(radians(-22.9068)) * cos(radians(latitude))"
    " * pow(sin(radians(longitude - (-43.1729)) / 2), 2))))"
)

RADIUS_FILTER_SQL = f"""
SELECT location_id, latitude, longitude, distance_m
FROM (SELECT location_id, latitude, longitude, {HAVERSINE_SQL} AS distance_m
      FROM sites WHERE latitude IS NOT NULL AND longitude IS NOT NULL)
WHERE distance_m <= 25000
"""

STATION_IDS_SQL = "SELECT location_id FROM sites"

STATION_SCAN_SQL = "SELECT location_id, site_name, latitude, longitude FROM sites"

STATION_LIMIT_SQL = f"""
SELECT location_id, CAST(row_number() OVER (ORDER BY location_id) AS INTEGER) AS pos
FROM ({RADIUS_FILTER_SQL}) ORDER BY location_id LIMIT 5
"""

REQUEST_URL_SQL = """
SELECT location_id,
       'https://air-api.invalid/v3/locations/' || CAST(location_id AS VARCHAR) || '/latest' AS latest_url,
       'https://air-api.invalid/v3/locations/' || CAST(location_id AS VARCHAR) || '/measurements' AS history_url
FROM sites
"""

STATION_READINGS_SQL = f"""
SELECT * FROM gold_readings
WHERE location_id IN (SELECT location_id FROM ({RADIUS_FILTER_SQL}))
"""
