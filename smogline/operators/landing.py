"""From landed files to Bronze records and Silver rows.

The input is the landing zone as a table, one row per file:
(file_name, landed_at, content). A file is one JSON array of objects or
JSON Lines (one object per non-blank line); anything else is corrupt and is
set aside by name rather than failing the run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smogline.functions.jsonvalue import field, json_kind, parse_json, parse_json_array, strict_string, text_kind
from smogline.functions.jsonvalue import typed_double, typed_long
from smogline.functions.timeparse import parse_instant, utc_date_text
from smogline.operators.filtering import explode_positions, keep_where

_LINE_BREAK = r"\r\n|\n|\r"


def with_file_records(files: DataFrame) -> DataFrame:
    """Add ``records`` (array of VARIANT objects), null for a corrupt file.

    Files that already carry ``records`` are returned as they are, so a
    parsed landing table can be kept and reused.
    """
    if "records" in files.columns:
        return files
    as_list = F.when(text_kind(F.col("content")) == "array", parse_json_array(F.col("content")))
    list_ok = as_list.isNotNull() & F.forall(as_list, lambda r: json_kind(r) == "object")
    lines = F.filter(F.split(F.col("content"), _LINE_BREAK), lambda s: F.trim(s) != "")
    parsed_lines = F.transform(lines, lambda s: parse_json(s))
    lines_ok = (F.size(lines) > 0) & F.forall(
        lines, lambda s: text_kind(s) == "object"
    ) & F.forall(parsed_lines, lambda r: r.isNotNull())
    records = F.when(list_ok, as_list).when(lines_ok, parsed_lines)
    return files.withColumn("records", records)


def corrupt_files(files: DataFrame) -> DataFrame:
    """Files that cannot be read as records: file_name, landed_at, content_chars."""
    corrupt = keep_where(with_file_records(files), F.col("records").isNull())
    return corrupt.select("file_name", "landed_at", F.length("content").alias("content_chars"))


def _typed_fields(rec: Column) -> list[Column]:
    """The six Bronze fields of a record VARIANT, each null when missing or of another type."""
    return [
        typed_long(field(rec, "$.location_id")).alias("location_id"),
        typed_long(field(rec, "$.sensor_id")).alias("sensor_id"),
        typed_double(field(rec, "$.measurement_value")).alias("measurement_value"),
        strict_string(field(rec, "$.utc_timestamp")).alias("utc_timestamp"),
        typed_double(field(rec, "$.latitude")).alias("latitude"),
        typed_double(field(rec, "$.longitude")).alias("longitude"),
    ]


def bronze_records(files: DataFrame) -> DataFrame:
    """One row per record of every readable file, with a fixed schema.

    Columns: file_name, landed_at, record_pos (0-based), location_id,
    sensor_id (JSON integers), measurement_value, latitude, longitude (JSON
    numbers, non-finite included) and utc_timestamp (a JSON string,
    unchanged). A missing member, or one of another type, is null.
    """
    exploded = explode_positions(with_file_records(files), F.col("records"), ["file_name", "landed_at"], "record_pos", "rec")
    return exploded.select("file_name", "landed_at", "record_pos", *_typed_fields(F.col("rec")))


def landed_rows(files: DataFrame) -> DataFrame:
    """Every landed file flattened once: a row per record, and one row per corrupt file.

    Columns: file_name, landed_at, content_chars, corrupt, record_pos (null
    on a corrupt file's row and on an empty file's row), the six Bronze
    fields, timestamp_casted and ingest_date. Small and typed, so it can be
    kept while Silver, its rejects and the quarantine are derived from it.
    """
    parsed = with_file_records(files)
    rows = parsed.select(
        "file_name",
        "landed_at",
        F.length("content").alias("content_chars"),
        F.col("records").isNull().alias("corrupt"),
        F.posexplode_outer("records").alias("record_pos", "rec"),
    )
    typed = rows.select(
        "file_name",
        "landed_at",
        "content_chars",
        "corrupt",
        F.col("record_pos").cast("int").alias("record_pos"),
        *_typed_fields(F.col("rec")),
    )
    return with_instant(typed)


def silver_of_landed(landed: DataFrame) -> DataFrame:
    """Silver rows (with lineage) of :func:`landed_rows`."""
    return landed.where(F.col("record_pos").isNotNull() & F.col("timestamp_casted").isNotNull()).drop(
        "content_chars", "corrupt"
    )


def rejects_of_landed(landed: DataFrame) -> DataFrame:
    """Records of :func:`landed_rows` whose timestamp does not parse."""
    return landed.where(F.col("record_pos").isNotNull() & F.col("timestamp_casted").isNull()).select(
        "file_name", "record_pos", "location_id", "sensor_id", "utc_timestamp"
    )


def corrupt_of_landed(landed: DataFrame) -> DataFrame:
    """Corrupt files of :func:`landed_rows`: file_name, landed_at, content_chars."""
    return landed.where(F.col("corrupt")).select("file_name", "landed_at", F.col("content_chars").cast("int"))


def with_instant(records: DataFrame) -> DataFrame:
    """Add ``timestamp_casted`` (the parsed instant) and ``ingest_date`` (its UTC date as text)."""
    return records.withColumn("timestamp_casted", parse_instant(F.col("utc_timestamp"))).withColumn(
        "ingest_date", utc_date_text(F.col("timestamp_casted"))
    )


def silver_rows(files: DataFrame) -> DataFrame:
    """Silver rows with lineage: records whose timestamp parses, repeats kept."""
    return keep_where(with_instant(bronze_records(files)), F.col("timestamp_casted").isNotNull())


def unreadable_timestamps(files: DataFrame) -> DataFrame:
    """Records set aside from Silver because their timestamp text does not parse."""
    unread = keep_where(with_instant(bronze_records(files)), F.col("timestamp_casted").isNull())
    return unread.select("file_name", "record_pos", "location_id", "sensor_id", "utc_timestamp")
