"""Gold: the served table of measurements, Parquet partitioned by ``ingest_date``.

Gold is only ever appended to. A merge computes the rows to add, pins them
(so that reading them again cannot see the Gold they were added to) and
appends them by column name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from smogline.schema import GOLD_COLUMNS, GOLD_SCHEMA


def create_gold(spark: SparkSession, path: str) -> None:
    """Create an empty, date-partitioned Gold at ``path`` unless one exists there."""
    (
        spark.createDataFrame([], GOLD_SCHEMA)
        .write.mode("ignore")
        .partitionBy("ingest_date")
        .parquet(path)
    )


def read_gold(spark: SparkSession, path: str) -> DataFrame:
    """Every Gold row, columns in Gold order."""
    return spark.read.schema(GOLD_SCHEMA).parquet(path).select(*GOLD_COLUMNS)


def append_gold(rows: DataFrame, path: str) -> int:
    """Append ``rows`` to Gold by column name; return how many were appended."""
    counted = Observation("gold_append")
    (
        rows.select(*GOLD_COLUMNS)
        # a date's rows go to few tasks, so each writes few files per date
        .hint("rebalance", "ingest_date")
        .observe(counted, F.count(F.lit(1)).alias("rows"))
        .write.mode("append")
        .partitionBy("ingest_date")
        .parquet(path)
    )
    return int(counted.get.get("rows", 0))


def write_gold(rows: DataFrame, path: str) -> None:
    """Write ``rows`` as a new Gold at ``path`` (fails if one exists)."""
    rows.select(*GOLD_COLUMNS).hint("rebalance", "ingest_date").write.mode("errorifexists").partitionBy(
        "ingest_date"
    ).parquet(path)
