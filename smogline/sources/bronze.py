"""The Bronze landing zone: one folder of JSON files per landed batch.

A landed file holds either one JSON array of flat records or JSON Lines.
Batches written here are JSON Lines, one record per line, with the
coordinate keys left out when a record has no position and non-finite
values written as the bare tokens ``NaN``, ``Infinity`` and ``-Infinity``.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from smogline.operators.sizing import spread_for_parsing
from smogline.schema import BRONZE_COLUMNS, BRONZE_SCHEMA, LANDING_SCHEMA

_QUOTED_NON_FINITE = r'"(measurement_value|latitude|longitude)":"(NaN|Infinity|-Infinity)"'


def record_line(extra: tuple[str, ...] = ()) -> Column:
    """One record as JSON text with no line break: the six Bronze fields
    (coordinates left out when null) plus any ``extra`` lineage fields."""
    line = F.to_json(F.struct(*[F.col(c) for c in (*BRONZE_COLUMNS, *extra)]))
    return F.regexp_replace(line, _QUOTED_NON_FINITE, '"$1":$2')


def record_lines(records: DataFrame) -> DataFrame:
    """One JSON text per record (column ``line``)."""
    return records.select(record_line().alias("line"))


def batch_dir(bronze_root: str, label: str) -> str:
    return f"{bronze_root.rstrip('/')}/{label}"


def write_batch(records: DataFrame, bronze_root: str, label: str) -> str | None:
    """Land ``records`` as the new batch ``label``; return its folder.

    Writes nothing and returns None when there is no record. Raises, writing
    nothing, when a batch with this label already exists.
    """
    kept = records.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if kept.isEmpty():
            return None
        target = batch_dir(bronze_root, label)
        record_lines(kept).write.mode("errorifexists").text(target)
    finally:
        kept.unpersist()
    return target


def batch_exists(spark: SparkSession, bronze_root: str, label: str) -> bool:
    """Whether a batch ``label`` has been landed."""
    try:
        spark.read.text(batch_dir(bronze_root, label))
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err):
            return False
        raise
    return True


def read_landing(spark: SparkSession, bronze_root: str, by_line: bool = False) -> DataFrame:
    """Every file under ``bronze_root`` as (file_name, landed_at, content).

    ``landed_at`` is the file's modification time. Batches written here hold one
    record per line: with ``by_line`` each line is a row, so that large files are
    read in parts. Files from elsewhere may be arrays and are read whole. A missing or empty root is
    no input, not an error.
    """
    try:
        files = (
            spark.read.option("wholetext", not by_line)
            .option("recursiveFileLookup", True)
            .text(bronze_root)
        )
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return spark.createDataFrame([], LANDING_SCHEMA)
        raise
    return spread_for_parsing(files).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.col("value").alias("content"),
    )


def read_written(spark: SparkSession, batch_path: str) -> DataFrame:
    """The records of a batch that :func:`write_batch` wrote, read with the types they were written with.

    A row per line, with the columns of :func:`smogline.operators.landing.landed_rows`
    up to the six Bronze fields. Much faster than reading texts whose form is unknown.
    """
    damaged = F.col("_damaged")  # the text of a line that is no such record, else null
    lines = (
        spark.read.schema(T.StructType([*BRONZE_SCHEMA.fields, T.StructField("_damaged", T.StringType())]))
        .option("columnNameOfCorruptRecord", "_damaged")
        .json(batch_path)
    )
    return lines.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.length(damaged).alias("content_chars"),
        damaged.isNotNull().alias("corrupt"),
        F.when(damaged.isNull(), 0).alias("record_pos"),
        *BRONZE_COLUMNS,
    )
