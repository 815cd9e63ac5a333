"""Queries compared with SQL stating the same results, run in DuckDB over the same tables."""

import os

import duckdb
import pytest

from smogline.plans import alarms, places, sensors, serving, stations, upkeep
from tests.compare import assert_same_rows, rows_of_duckdb, rows_of_spark

TABLES = ["sites", "site_sensors", "api_responses", "landing_files", "gold_readings", "reporting_intervals"]

CASES = {
    "interval_in_force": (sensors.interval_in_force, sensors.INTERVAL_IN_FORCE_SQL),
    "sensor_outages": (sensors.sensor_outages, sensors.SENSOR_OUTAGES_SQL),
    "hourly_series": (sensors.hourly_series, sensors.HOURLY_SERIES_SQL),
    "outlier_readings": (sensors.outlier_readings, sensors.OUTLIER_READINGS_SQL),
    "dust_alarms": (alarms.dust_alarms, alarms.DUST_ALARMS_SQL),
    "nearest_fixed_station": (places.nearest_fixed_station, places.NEAREST_FIXED_STATION_SQL),
    "station_daily_job": (upkeep.station_daily_job, upkeep.STATION_DAILY_JOB_SQL),
    "sensor_coverage": (upkeep.sensor_coverage, upkeep.SENSOR_COVERAGE_SQL),
    "radius_filter": (stations.radius_filter, stations.RADIUS_FILTER_SQL),
    "station_ids": (stations.station_ids, stations.STATION_IDS_SQL),
    "station_scan": (stations.station_scan, stations.STATION_SCAN_SQL),
    "station_limit": (stations.station_limit, stations.STATION_LIMIT_SQL),
    "request_url": (stations.request_url, stations.REQUEST_URL_SQL),
    "station_readings": (stations.station_readings, stations.STATION_READINGS_SQL),
    "gold_scan": (serving.gold_scan, serving.GOLD_SCAN_SQL),
    "total_measurements": (serving.total_measurements, serving.TOTAL_MEASUREMENTS_SQL),
    "unique_sensors": (serving.unique_sensors, serving.UNIQUE_SENSORS_SQL),
    "mean_measurement": (serving.mean_measurement, serving.MEAN_MEASUREMENT_SQL),
    "map_points": (serving.map_points, serving.MAP_POINTS_SQL),
    "lookback_filter": (serving.lookback_filter, serving.LOOKBACK_FILTER_SQL),
    "newest_first": (serving.newest_first, serving.NEWEST_FIRST_SQL),
    "newest_rows": (serving.newest_rows, serving.NEWEST_ROWS_SQL),
    "history_limit": (serving.history_limit, serving.HISTORY_LIMIT_SQL),
    "station_lookback_history": (serving.station_lookback_history, serving.STATION_LOOKBACK_HISTORY_SQL),
    "sensor_series": (serving.sensor_series, serving.SENSOR_SERIES_SQL),
    "latest_per_sensor": (serving.latest_per_sensor, serving.LATEST_PER_SENSOR_SQL),
    "format_kpi": (serving.format_kpi, serving.FORMAT_KPI_SQL),
    "mean_by_parameter": (serving.mean_by_parameter, serving.MEAN_BY_PARAMETER_SQL),
    "audit_timestamp": (serving.audit_timestamp, serving.AUDIT_TIMESTAMP_SQL),
    "daily_partition_counts": (serving.daily_partition_counts, serving.DAILY_PARTITION_COUNTS_SQL),
    "gold_duplicate_keys": (serving.gold_duplicate_keys, serving.GOLD_DUPLICATE_KEYS_SQL),
    "station_freshness": (serving.station_freshness, serving.STATION_FRESHNESS_SQL),
}


def duck(data_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t)}.parquet')")
    return con


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_stated_sql(spark, data_root, folder, name):
    data_dir = os.path.join(data_root, folder)
    query, sql = CASES[name]
    assert_same_rows(rows_of_duckdb(duck(data_dir), sql), rows_of_spark(query(spark, data_dir)))
