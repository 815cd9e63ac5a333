"""Column layouts of the pipeline's layers."""

from pyspark.sql import types as T

#: The natural key of a measurement.
KEY = ["location_id", "sensor_id", "utc_timestamp"]

#: Flat Bronze record, as landed.
BRONZE_COLUMNS = [
    "location_id",
    "sensor_id",
    "measurement_value",
    "utc_timestamp",
    "latitude",
    "longitude",
]

#: Silver: Bronze plus the parsed instant and its UTC date as text.
SILVER_COLUMNS = BRONZE_COLUMNS + ["timestamp_casted", "ingest_date"]

#: Gold, in table order.
GOLD_COLUMNS = [
    "location_id",
    "sensor_id",
    "measurement_value",
    "utc_timestamp",
    "latitude",
    "longitude",
    "ingest_date",
    "last_updated",
]

GOLD_SCHEMA = T.StructType(
    [
        T.StructField("location_id", T.LongType()),
        T.StructField("sensor_id", T.LongType()),
        T.StructField("measurement_value", T.DoubleType()),
        T.StructField("utc_timestamp", T.TimestampType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("ingest_date", T.DateType()),
        T.StructField("last_updated", T.TimestampType()),
    ]
)

#: Silver as stored: the contract columns plus the lineage of each record
#: (which landed file it came from, when that file landed, its position).
SILVER_STORED_SCHEMA = T.StructType(
    [
        T.StructField("location_id", T.LongType()),
        T.StructField("sensor_id", T.LongType()),
        T.StructField("measurement_value", T.DoubleType()),
        T.StructField("utc_timestamp", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("timestamp_casted", T.TimestampType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("record_pos", T.IntegerType()),
        T.StructField("ingest_date", T.StringType()),
    ]
)

#: Bronze records as written.
BRONZE_SCHEMA = T.StructType([f for f in SILVER_STORED_SCHEMA.fields if f.name in BRONZE_COLUMNS])

#: The landing zone as a table: one row per landed file.
LANDING_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("content", T.StringType()),
    ]
)
