"""Queries that compare positions: mobile readings with fixed stations, and stations with each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogline.operators.nearest import with_nearest
from smogline.operators.same_station import with_common_id
from smogline.operators.serving import map_points
from smogline.operators.stations import readings_of
from smogline.operators.tiles import tile_summaries
from smogline.plans._inputs import table


def nearest_fixed_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reading of a mobile station with the closest fixed station to where it was taken."""
    sites = table(spark, data_dir, "sites")
    mobile = readings_of(table(spark, data_dir, "gold_readings"), sites.where("is_mobile"))
    readings = mobile.select("location_id", "sensor_id", "utc_timestamp", "measurement_value", "latitude", "longitude")
    return with_nearest(readings, sites.where(~F.col("is_mobile")))


def duplicate_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every station with the id that all its listings share."""
    return with_common_id(table(spark, data_dir, "sites"))


def map_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold's map points per tile, for every zoom level of the dashboard's map."""
    return tile_summaries(map_points(table(spark, data_dir, "gold_readings")))


MAP_TILES_SQL = """
WITH points AS (
  SELECT (longitude + 180) / 360 AS u, (1 - ln(tan(radians(latitude)) + 1 / cos(radians(latitude))) / pi()) / 2 AS v,
         CASE WHEN isfinite(measurement_value) THEN measurement_value END AS value
  FROM gold_readings WHERE abs(latitude) <= 85.05112878 AND abs(longitude) <= 180
)
SELECT CAST(z AS INT) AS zoom, CAST(least(greatest(floor(u * 2 ** z), 0), 2 ** z - 1) AS INT) AS x,
       CAST(least(greatest(floor(v * 2 ** z), 0), 2 ** z - 1) AS INT) AS y, count(*) AS points, avg(value) AS mean_value
FROM points, generate_series(0, 14) t(z) GROUP BY ALL
"""

NEAREST_FIXED_STATION_SQL = """
WITH mobile AS (
  SELECT g.* FROM gold_readings g SEMI JOIN (SELECT location_id FROM sites WHERE is_mobile) USING (location_id)
), fixed AS (
  SELECT location_id, latitude, longitude FROM sites WHERE NOT is_mobile AND latitude IS NOT NULL AND longitude IS NOT NULL
), nearest AS (
  SELECT p.latitude, p.longitude, min((distance_m, f.location_id)) AS best
  FROM (SELECT DISTINCT latitude, longitude FROM mobile WHERE latitude IS NOT NULL AND longitude IS NOT NULL) p, fixed f,
       LATERAL (SELECT 2 * 6371008.8 * asin(sqrt(least(1.0,
         pow(sin(radians(f.latitude - p.latitude) / 2), 2)
         + cos(radians(p.latitude)) * cos(radians(f.latitude)) * pow(sin(radians(f.longitude - p.longitude) / 2), 2)))) AS distance_m)
  GROUP BY ALL
)
SELECT m.location_id, sensor_id, utc_timestamp, measurement_value, m.latitude, m.longitude,
       best[2] AS nearest_location_id, best[1] AS distance_m
FROM mobile m LEFT JOIN nearest n ON m.latitude = n.latitude AND m.longitude = n.longitude
"""
