"""Jobs built on Gold: corrected readings, the daily pollution table and sensor coverage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smogline.functions.timeparse import instant_literal, utc_date
from smogline.operators.merge import (
    SILVER_KEY,
    first_per_key,
    gold_rows_for_days,
    landing_order,
    to_gold,
    with_key,
    without_key,
)
from smogline.operators.serving import normalised_unit
from smogline.plans._inputs import table
from smogline.schema import GOLD_COLUMNS
from smogline.session import configure, pin, scratch_path
from smogline.sources.gold_dates import filed_under, replace_dates

_GOLD_KEY = ["location_id", "sensor_id", "utc_timestamp"]
_OTHERS = [c for c in GOLD_COLUMNS if c not in _GOLD_KEY]


def _missing(value: Column) -> Column:
    return value.isNull() | F.isnan(value)


def upsert_changes(silver: DataFrame, gold: DataFrame, as_of) -> DataFrame:
    """The Gold rows that an upsert of ``silver`` inserts or changes, one per key, and what they replace.

    Per key the latest landed value counts, missing values only if there is no
    other. It is inserted if Gold lacks the key and replaces a different value if
    it isn't missing; every other column of a Gold row stays. Of several Gold
    rows with one key, the one loaded last stays. Adds ``change`` (inserted, corrected or repeated)
    and ``replaces``, the dates under which the key's rows were filed. Rows of either side are
    reduced in each task before they are shuffled by the full key.
    """
    latest = [_missing(F.col("measurement_value")), -F.unix_micros("landed_at"), *landing_order()[1:]]
    source = to_gold(first_per_key(with_key(silver), SILVER_KEY, latest), as_of)
    no_position = F.col("latitude").isNull() | F.col("longitude").isNull()
    loaded_last = F.struct(
        (-F.unix_micros("last_updated")).alias("newest"),
        F.col("measurement_value").isNull().alias("no_value"),
        "measurement_value",
        no_position.alias("no_position"),
        *("latitude", "longitude", "ingest_date", "last_updated"),
    )
    current = gold.groupBy(*_GOLD_KEY).agg(
        F.min(loaded_last).alias("g"), F.collect_set("ingest_date").alias("replaces"), F.count(F.lit(1)).alias("rows")
    )
    joined = current.join(source.select(*_GOLD_KEY, F.struct(*_OTHERS).alias("s")), _GOLD_KEY, "full")
    value = F.col("s.measurement_value")
    corrected = F.coalesce(~_missing(value) & ~value.eqNullSafe(F.col("g.measurement_value")), F.lit(False))
    change = F.when(F.col("g").isNull(), "inserted").when(corrected, "corrected").when(F.col("rows") > 1, "repeated")
    columns = {c: F.when(F.col("g").isNull(), F.col(f"s.{c}")).otherwise(F.col(f"g.{c}")) for c in _OTHERS}
    for c in ("measurement_value", "last_updated"):
        columns[c] = F.when(F.col("g").isNull() | corrected, F.col(f"s.{c}")).otherwise(F.col(f"g.{c}"))
    return joined.where(change.isNotNull()).select(
        *(columns[c].alias(c) if c in columns else c for c in GOLD_COLUMNS),
        change.alias("change"),
        F.coalesce("replaces", F.array().cast("array<date>")).alias("replaces"),
    )


def upsert_gold(
    spark: SparkSession, silver: DataFrame, gold_path: str, as_of, work_path: str, days: list | None = None
) -> DataFrame:
    """Upsert Silver rows into Gold, rewriting only the dates in which a row changes.

    Returns the number of changes of each kind per date. Source rows with a null key part go to
    ``null-keys`` in the new folder ``work_path``, which also lets an interrupted run be finished (see
    :mod:`smogline.sources.gold_dates`). By default all of Gold is compared, which also
    removes keys held twice. ``days``, the UTC dates of the source's readings, limits that to readings of these days.
    """
    configure(spark)

    def changes(gold: DataFrame) -> tuple[DataFrame, DataFrame]:
        without_key(silver).write.mode("overwrite").parquet(f"{work_path}/null-keys")
        compared = gold if days is None else gold_rows_for_days(gold, days)
        changed = pin(upsert_changes(silver, compared, as_of))
        dates = F.array_distinct(F.concat("replaces", F.array("ingest_date")))
        report = changed.groupBy("ingest_date", "change").agg(
            F.count(F.lit(1)).alias("readings"), F.array_distinct(F.flatten(F.collect_set(dates))).alias("dates")
        )
        concerned = [row[0] for row in report.select(F.explode("dates")).distinct().collect()]
        kept = filed_under(gold, concerned).join(changed.select(*_GOLD_KEY), _GOLD_KEY, "left_anti")
        return report, kept.select(*GOLD_COLUMNS).unionByName(changed.select(*GOLD_COLUMNS))

    return replace_dates(spark, gold_path, work_path, changes).drop("dates")


def repair_dates(spark: SparkSession, gold_path: str, work_path: str) -> DataFrame:
    """Move Gold rows that aren't filed under the UTC date of their reading.

    Returns the number of rows moved per old and new date. Only these dates are rewritten.
    ``work_path`` is a new folder, or that of an interrupted run to finish it.
    """
    configure(spark)
    right = F.coalesce(utc_date(F.col("utc_timestamp")), F.col("ingest_date"))

    def changes(gold: DataFrame) -> tuple[DataFrame, DataFrame]:
        misfiled = gold.where(~right.eqNullSafe(F.col("ingest_date")))
        moved = misfiled.groupBy(F.col("ingest_date").alias("old_date"), right.alias("new_date")).agg(F.count(F.lit(1)).alias("readings"))
        report = pin(moved.withColumn("dates", F.array("old_date", "new_date")))
        concerned = [row[0] for row in report.select(F.explode("dates")).distinct().collect()]
        return report, filed_under(gold, concerned).withColumn("ingest_date", right)

    return replace_dates(spark, gold_path, work_path, changes).drop("dates")


def daily_pollution(gold: DataFrame, sensors: DataFrame) -> DataFrame:
    """Readings per station, pollutant, unit and UTC day; repeated rows count once, missing values not at all."""
    described = sensors.select(
        "sensor_id", F.lower(F.trim("parameter")).alias("parameter"), normalised_unit(F.col("units")).alias("unit")
    )
    readings = gold.where(~_missing(F.col("measurement_value"))).distinct()
    return (
        readings.join(described, "sensor_id")
        .groupBy("location_id", "parameter", "unit", utc_date(F.col("utc_timestamp")).alias("day"))
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.count_distinct("sensor_id").alias("sensors"),
            F.avg("measurement_value").alias("mean_value"),
            F.min("measurement_value").alias("min_value"),
            F.max("measurement_value").alias("max_value"),
        )
    )


def station_daily_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily pollution table, written by day and read back."""
    days = daily_pollution(table(spark, data_dir, "gold_readings"), table(spark, data_dir, "site_sensors"))
    path = scratch_path(spark, "station-days")
    days.hint("rebalance", "day").write.partitionBy("day").parquet(path)
    return spark.read.schema(days.schema).parquet(path).select(*days.columns)


def coverage(sensors: DataFrame, intervals: DataFrame, gold: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """Readings received and expected for every sensor and UTC day from ``first_day`` to ``last_day``."""
    first, last = F.lit(first_day).cast("date"), F.lit(last_day).cast("date")
    days = sensors.select("sensor_id", "location_id", F.explode(F.sequence(first, last)).alias("day"))
    received = (
        gold.where(
            (F.col("utc_timestamp") >= instant_literal(f"{first_day}T00:00:00Z"))
            & (F.col("utc_timestamp") < instant_literal(f"{last_day}T00:00:00Z") + F.make_dt_interval(F.lit(1)))
        )
        .select("sensor_id", "utc_timestamp")
        .distinct()
        .groupBy("sensor_id", utc_date(F.col("utc_timestamp")).alias("day"))
        .agg(F.count(F.lit(1)).alias("received"))
    )
    settings = intervals.groupBy("sensor_id").agg(
        F.sort_array(F.collect_list(F.struct("valid_from", "setting_id", "interval_s")), asc=False).alias("settings")
    )
    valid = F.get(F.filter("settings", lambda s: s["valid_from"] <= F.col("day")), F.lit(0))["interval_s"]
    joined = days.join(settings, "sensor_id", "left").join(received, ["sensor_id", "day"], "left")
    expected = joined.withColumns(
        {"received": F.coalesce("received", F.lit(0)), "interval": valid}
    ).withColumn("expected", F.when(F.col("interval") >= 1, 86_400 / F.col("interval")))
    return expected.select(
        "sensor_id",
        "day",
        "location_id",
        "received",
        "expected",
        (F.col("received") / F.col("expected")).alias("coverage"),
        F.coalesce((F.col("expected") >= 1) & (F.col("received") == 0), F.lit(False)).alias("silent"),
    )


def sensor_coverage(
    spark: SparkSession, data_dir: str, first_day: str = "2024-01-01", last_day: str = "2024-03-24"
) -> DataFrame:
    """Readings received compared with those that each sensor's reporting interval promises, by day."""
    return coverage(
        *(table(spark, data_dir, name) for name in ("site_sensors", "reporting_intervals", "gold_readings")),
        first_day,
        last_day,
    )


_UNIT = "CASE WHEN trim(units) IN ('µg/m³', 'μg/m³', 'ug/m3') THEN 'µg/m³' ELSE trim(units) END"

STATION_DAILY_JOB_SQL = f"""
SELECT location_id, parameter, unit, CAST(timezone('UTC', utc_timestamp) AS DATE) AS day, count(*) AS readings,
       count(DISTINCT g.sensor_id) AS sensors, avg(measurement_value) AS mean_value,
       min(measurement_value) AS min_value, max(measurement_value) AS max_value
FROM (SELECT DISTINCT * FROM gold_readings) g
JOIN (SELECT sensor_id, lower(trim(parameter)) AS parameter, {_UNIT} AS unit FROM site_sensors) s
  ON g.sensor_id = s.sensor_id
WHERE lower(CAST(measurement_value AS VARCHAR)) <> 'nan'
GROUP BY ALL
"""

SENSOR_COVERAGE_SQL = """
WITH days AS (
  SELECT sensor_id, location_id, CAST(d AS DATE) AS day
  FROM site_sensors, generate_series(DATE '2024-01-01', DATE '2024-03-24', INTERVAL 1 DAY) t(d)
), got AS (
  SELECT sensor_id, CAST(timezone('UTC', utc_timestamp) AS DATE) AS day, count(DISTINCT utc_timestamp) AS n
  FROM gold_readings GROUP BY ALL
), promised AS (
  SELECT d.*, coalesce(n, 0) AS received,
         (SELECT arg_max(coalesce(interval_s, 0), (valid_from, setting_id)) FROM reporting_intervals r
          WHERE r.sensor_id = d.sensor_id AND r.valid_from <= d.day) AS seconds
  FROM days d LEFT JOIN got ON got.sensor_id = d.sensor_id AND got.day = d.day
), compared AS (
  SELECT *, CASE WHEN seconds >= 1 THEN 86400.0::DOUBLE / seconds END AS expected FROM promised
)
SELECT sensor_id, day, location_id, received, expected, received / expected AS coverage,
       coalesce(expected >= 1 AND received = 0, false) AS silent
FROM compared
"""
