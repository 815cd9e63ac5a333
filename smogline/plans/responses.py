"""Queries over saved API responses: parsing, the measurement contract and fetch outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogline.functions.jsonvalue import json_kind
from smogline.operators.contract import (
    accepted_records,
    ok_items,
    rejected_records,
    once_per_item,
    response_items,
    with_parsed_body,
)
from smogline.operators.filtering import keep_where
from smogline.operators.landing import bronze_records
from smogline.plans._inputs import table
from smogline.schema import BRONZE_COLUMNS
from smogline.sources.bronze import record_line


def json_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per saved response: is the body JSON, what kind is its ``results`` and how many items."""
    parsed = with_parsed_body(table(spark, data_dir, "api_responses"))
    is_json = F.when(F.col("body").isNotNull(), F.col("doc").isNotNull())
    count = F.when(F.col("results_kind") == "array", F.size("results_items"))
    return parsed.select(
        "response_id",
        is_json.alias("is_json"),
        F.col("results_kind"),
        count.cast("int").alias("item_count"),
    )


def results_explode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per element of each distinct response's ``results`` array, with its JSON kind."""
    items = response_items(table(spark, data_dir, "api_responses"))
    return once_per_item(items.select("response_id", "item_pos", json_kind(F.col("item")).alias("item_kind")))


def contract_coerce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every item of a successful response, each field converted by the lax rules, with ``accepted``."""
    items = ok_items(table(spark, data_dir, "api_responses"))
    return once_per_item(items.select(
        "response_id",
        "item_pos",
        "location_id",
        "sensor_id",
        "measurement_value",
        "utc_text",
        "local_text",
        "latitude",
        "longitude",
        "accepted",
    ))


def contract_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted items of successful responses, flattened to Bronze's six fields."""
    return accepted_records(table(spark, data_dir, "api_responses"))


def flatten_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted nested items mapped to the flat Bronze record."""
    return accepted_records(table(spark, data_dir, "api_responses"))


def optional_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per accepted item: whether it carries a position, and the position when it does."""
    items = keep_where(ok_items(table(spark, data_dir, "api_responses")), F.col("accepted"))
    return once_per_item(
        items.select(
            "response_id",
            "item_pos",
            "has_coordinates",
            F.when(F.col("has_coordinates"), F.col("latitude")).alias("latitude"),
            F.when(F.col("has_coordinates"), F.col("longitude")).alias("longitude"),
        )
    )


def contract_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rejected item and unusable body of successful responses, with the first reason."""
    return rejected_records(table(spark, data_dir, "api_responses"))


def json_serialize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each accepted record as one JSON line, as landed in Bronze."""
    records = accepted_records(table(spark, data_dir, "api_responses"))
    return records.select("response_id", "item_pos", record_line().alias("line"))


def response_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station: responses, successes, client and server errors, timeouts, last success and
    successful responses whose body cannot be used."""
    parsed = with_parsed_body(table(spark, data_dir, "api_responses"))
    status = F.col("status")
    ok = status == 200
    unusable = ok & (
        F.col("doc").isNull() | (F.col("doc_kind") != "object") | F.coalesce(F.col("results_kind") != "array", F.lit(True))
    )
    outcomes = once_per_item(
        parsed.select("response_id", "location_id", "status", "requested_at", unusable.alias("unusable")),
        ["response_id"],
    )
    ok = F.col("status") == 200
    return outcomes.groupBy("location_id").agg(
        F.count(F.lit(1)).alias("responses"),
        F.count_if(ok).alias("ok"),
        F.count_if(status.between(400, 499)).alias("client_errors"),
        F.count_if(status.between(500, 599)).alias("server_errors"),
        F.count_if(status.isNull()).alias("timeouts"),
        F.max(F.when(ok, F.col("requested_at"))).alias("last_ok_at"),
        F.count_if(F.col("unusable")).alias("unusable_ok"),
    )


def union_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records from saved responses and from landed files in one table, duplicates kept."""
    from_responses = accepted_records(table(spark, data_dir, "api_responses")).select(
        F.lit("response").alias("origin"), *BRONZE_COLUMNS
    )
    from_files = bronze_records(table(spark, data_dir, "landing_files")).select(
        F.lit("file").alias("origin"), *BRONZE_COLUMNS
    )
    return from_responses.unionByName(from_files, allowMissingColumns=True)
