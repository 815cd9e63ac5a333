"""How readings changed over the files that brought them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from smogline.operators.landing import silver_rows
from smogline.operators.merge import SILVER_KEY, with_key
from smogline.plans._inputs import table


def value_versions(silver: DataFrame) -> DataFrame:
    """Every value that a reading has had, with the period in which it was the current one.

    Equal values that landed one after another are one version; a value that returns
    later starts a new one. Of several values that landed at the same instant the smallest counts. Missing
    values are left out. Copies are dropped in each task first, so a reading's window holds one
    row per landing instant, however many files repeat it.
    """
    value = F.col("measurement_value")
    known = with_key(silver).where(value.isNotNull() & ~F.isnan(value))
    landed = known.groupBy(*SILVER_KEY, "landed_at").agg(F.min(value).alias("measurement_value"))
    in_order = Window.partitionBy(*SILVER_KEY).orderBy("landed_at")
    changed = ~value.eqNullSafe(F.lag(value).over(in_order))
    numbered = landed.withColumn("changed", changed).withColumn("version", F.count_if("changed").over(in_order).cast("int"))
    versions = numbered.groupBy(*SILVER_KEY, "version").agg(
        F.min(value).alias("measurement_value"), F.min("landed_at").alias("valid_from"), F.count(F.lit(1)).alias("landings")
    )
    by_version = Window.partitionBy(*SILVER_KEY).orderBy("version")
    return versions.select(
        "location_id",
        "sensor_id",
        F.col("timestamp_casted").alias("utc_timestamp"),
        "version",
        "measurement_value",
        "valid_from",
        F.lead("valid_from").over(by_version).alias("valid_to"),
        "landings",
    )


def correction_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """All versions of all landed readings."""
    return value_versions(silver_rows(table(spark, data_dir, "landing_files")))
