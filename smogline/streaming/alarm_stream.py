"""Raise and close dust alarms as readings arrive, in any order.

Each micro-batch adds its readings to a store and works out anew what they can have changed:
a sensor's alarms from the first one that was open at its earliest new reading. So a late
reading revises alarms that were already raised, and older ones stay as they are. Every batch writes
the alarms of its sensors to a folder named after it. A batch that runs again after a failure replaces that folder and so
neither loses nor repeats an alarm. Alarms of silent sensors close by time alone: :func:`read_alarms` compares their end with the
instant asked for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from smogline.functions.timeparse import instant_literal, utc_date
from smogline.operators.alarms import as_seen_at, dust_readings, find_alarms
from smogline.operators.merge import first_per_key
from smogline.operators.series import INSTANT
from smogline.operators.sizing import broadcast_if_small
from smogline.session import configure

_READINGS = (
    "sensor_id long, utc_timestamp timestamp, measurement_value double, last_updated timestamp, parameter string, limit double, day date, batch long"
)
#: An alarm, or with null opened_at the mark of a sensor whose alarms a batch worked out anew.
_ALARMS = (
    "sensor_id long, parameter string, opened_at timestamp, closes_at timestamp, high_readings long, peak_mean double, batch long"
)


def _stored(spark: SparkSession, path: str, schema: str, before: int) -> DataFrame:
    """What batches before ``before`` wrote; nothing if there is no such folder yet."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    if not folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder):
        return spark.createDataFrame([], T._parse_datatype_string(schema))
    return spark.read.schema(schema).parquet(path).where(F.col("batch") < before)


def _newest(alarms: DataFrame) -> DataFrame:
    """Each sensor's alarms as the last batch with readings of it left them."""
    last = alarms.groupBy("sensor_id").agg(F.max("batch").alias("batch"))
    return alarms.join(broadcast_if_small(last), ["sensor_id", "batch"]).where("opened_at IS NOT NULL").drop("batch")


def update_alarms(spark: SparkSession, gold: DataFrame, batch_id: int, sensors: DataFrame, state_dir: str) -> None:
    """Take in one batch of Gold readings."""
    day = utc_date(F.col("utc_timestamp"))
    arrived = f"{state_dir}/readings/batch={batch_id}"
    dust_readings(gold, sensors).withColumn("day", day).write.mode("overwrite").partitionBy("day").parquet(arrived)
    readings = _stored(spark, f"{state_dir}/readings", _READINGS, batch_id + 1)
    alarms = _newest(_stored(spark, f"{state_dir}/alarms", _ALARMS, batch_id))

    touched = readings.where(F.col("batch") == batch_id).groupBy("sensor_id").agg(F.min("utc_timestamp").alias("first"))
    still_open = alarms.join(touched, "sensor_id").where("closes_at >= first").groupBy("sensor_id").agg(F.min("opened_at").alias("open"))
    since = touched.join(still_open, "sensor_id", "left").select("sensor_id", F.least("first", "open").alias("since"))
    since = broadcast_if_small(since)
    first_day = since.agg(F.min(utc_date(F.col("since")))).first()[0]
    if first_day is None:
        return
    day_before = F.make_dt_interval(F.lit(1))
    recent = readings.where(F.col("day") >= F.date_sub(F.lit(first_day), 1)).join(since, "sensor_id")
    recent = recent.where(F.col("utc_timestamp") > F.col("since") - day_before).drop("day", "batch")
    again = first_per_key(recent, INSTANT, [F.col("last_updated"), F.col("measurement_value")])
    new = find_alarms(again, since=F.col("since"))
    kept = alarms.join(since, "sensor_id").where("opened_at < since").select(*new.columns)
    marks = since.select("sensor_id")
    found = kept.unionByName(new).unionByName(marks, allowMissingColumns=True)
    found.write.mode("overwrite").parquet(f"{state_dir}/alarms/batch={batch_id}")


def read_alarms(spark: SparkSession, state_dir: str, as_of: str) -> DataFrame:
    """All alarms as known at ``as_of``: sensor_id, parameter, opened_at, closed_at, high_readings and peak_mean."""
    alarms = _newest(_stored(spark, f"{state_dir}/alarms", _ALARMS, 2**63 - 1))
    return as_seen_at(alarms, instant_literal(as_of))


def start_alarm_stream(
    spark: SparkSession, readings: DataFrame, sensors: DataFrame, state_dir: str, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Start keeping the alarms under ``state_dir`` up to date with a stream of Gold readings.

    With ``available_now`` the query processes what has arrived and stops.
    """
    configure(spark)

    def update(batch: DataFrame, batch_id: int) -> None:
        update_alarms(spark, batch, batch_id, sensors, state_dir)

    writer = readings.writeStream.foreachBatch(update).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
