"""The measurement contract, expressed as column predicates over VARIANT items.

A saved API response body is ``{"results": [item, ...], ...}``. An item is
accepted when:

* it is a JSON object;
* ``datetime`` is an object whose ``utc`` and ``local`` are strings;
* ``value`` passes the lax number rule (:func:`~smogline.functions.jsonvalue.lax_double`);
* ``coordinates`` is absent, null, or an object whose ``latitude`` and
  ``longitude`` both pass the lax number rule;
* ``sensorsId`` and ``locationsId`` pass the lax integer rule
  (:func:`~smogline.functions.jsonvalue.lax_long`).

Other members are ignored and names are case-sensitive. Rejected items are
kept apart with the first failing check instead of vanishing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smogline.operators.filtering import explode_positions, keep_where
from smogline.functions.jsonvalue import (
    as_array,
    field,
    json_kind,
    kind_of_schema,
    lax_double,
    lax_long,
    parse_json,
    strict_string,
    text_kind,
)

#: Item-level reject reasons, in the order the checks are made.
ITEM_REASONS = [
    "item_not_object",
    "bad_datetime",
    "bad_value",
    "bad_coordinates",
    "bad_sensorsId",
    "bad_locationsId",
]


def unique_responses(responses: DataFrame) -> DataFrame:
    """One row per saved response; stored copies share their ``response_id``."""
    return responses.dropDuplicates(["response_id"])


def _ok_responses(responses: DataFrame) -> DataFrame:
    """Status-200 responses. A stream drops stored copies here (its state holds
    response ids); a batch parses every row and drops copies from the much
    smaller per-item rows instead, so raw bodies are never shuffled."""
    ok = responses.where(F.col("status") == 200)
    return unique_responses(ok) if responses.isStreaming else ok


def once_per_item(rows: DataFrame, key: list[str] | None = None) -> DataFrame:
    """Rows of a batch with the copies of a stored-twice response removed."""
    if rows.isStreaming:
        return rows
    return rows.dropDuplicates(key or ["response_id", "item_pos"])


def with_parsed_body(responses: DataFrame) -> DataFrame:
    """Add ``doc`` (the parsed body), ``doc_kind``, ``results``, ``results_kind`` and
    ``results_items`` (the results array, null unless it is one)."""
    parsed = responses.withColumn("_body_kind", text_kind(F.col("body")))
    parsed = parsed.withColumn("doc", parse_json(F.col("body")))
    parsed = parsed.withColumn("doc_kind", F.when(F.col("doc").isNotNull(), F.col("_body_kind")))
    parsed = parsed.withColumn(
        "results", F.when(F.col("doc_kind") == "object", field(F.col("doc"), "$.results"))
    )
    parsed = parsed.withColumn("results_items", as_array(F.col("results")))
    results_kind = (
        F.when(F.col("results").isNull(), F.lit(None).cast("string"))
        .when(F.col("results_items").isNotNull(), "array")
        .otherwise(json_kind(F.col("results")))
    )
    return parsed.withColumn("results_kind", results_kind).drop("_body_kind")


def response_items(responses: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per element of each body's ``results`` array: ``item_pos`` (0-based) and ``item``.

    Bodies that are not JSON objects, or whose ``results`` is missing or not
    an array, give no rows. ``keep`` names response columns to carry along.
    """
    keep = keep or ["response_id"]
    parsed = with_parsed_body(responses)
    return explode_positions(parsed, F.col("results_items"), keep, "item_pos", "item")


def coerce_items(items: DataFrame) -> DataFrame:
    """Convert every item field to its declared type; add ``reason`` and ``accepted``.

    Adds location_id, sensor_id, measurement_value, utc_text, local_text,
    latitude, longitude (null when missing or not convertible, all null for
    a non-object item), ``has_coordinates``, the first failing check
    (``reason``, null when accepted) and ``accepted``.
    """
    item = F.col("item")
    # Each stage computes what the next one reads several times, so the
    # optimizer keeps the stages apart instead of repeating the work.
    stage = items.withColumns(
        {
            "_datetime": field(item, "$.datetime"),
            "_coords": field(item, "$.coordinates"),
            "_value": field(item, "$.value"),
            "_sensor": field(item, "$.sensorsId"),
            "_location": field(item, "$.locationsId"),
        }
    )
    stage = stage.withColumns(
        {
            "_utc": field(F.col("_datetime"), "$.utc"),
            "_local": field(F.col("_datetime"), "$.local"),
            "_lat": field(F.col("_coords"), "$.latitude"),
            "_lon": field(F.col("_coords"), "$.longitude"),
        }
    )
    # Only objects have members, so the schema of a whole object is read just when none was found in it.
    members = {"item": ["_datetime"], "_datetime": ["_utc", "_local"], "_coords": ["_lat", "_lon"]}
    scalars = ["_value", "_sensor", "_location", "_utc", "_local", "_lat", "_lon"]
    schemas = {c: F.schema_of_variant(F.col(c)) for c in scalars} | {
        c: F.when(F.coalesce(*found).isNotNull(), "OBJECT").otherwise(F.schema_of_variant(F.col(c)))
        for c, found in members.items()
    }
    kinds = list(schemas)
    stage = stage.withColumns({f"{c}_schema": schema for c, schema in schemas.items()})
    stage = stage.withColumns({f"{c}_kind": kind_of_schema(F.col(c), F.col(f"{c}_schema")) for c in kinds})

    def kind(c: str) -> Column:
        return F.col(f"{c}_kind")

    stage = stage.withColumns(
        {
            "utc_text": strict_string(F.col("_utc"), kind("_utc")),
            "local_text": strict_string(F.col("_local"), kind("_local")),
            "measurement_value": lax_double(F.col("_value"), kind("_value")),
            "sensor_id": lax_long(F.col("_sensor"), kind("_sensor"), F.col("_sensor_schema")),
            "location_id": lax_long(F.col("_location"), kind("_location"), F.col("_location_schema")),
            "latitude": F.when(kind("_coords") == "object", lax_double(F.col("_lat"), kind("_lat"))),
            "longitude": F.when(kind("_coords") == "object", lax_double(F.col("_lon"), kind("_lon"))),
        }
    )
    coords_object = F.col("_coords_kind") == "object"
    coords_ok = (
        F.col("_coords").isNull()
        | (F.col("_coords_kind") == "null")
        | (coords_object & F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    )
    datetime_ok = (
        (F.col("_datetime_kind") == "object")
        & F.col("utc_text").isNotNull()
        & F.col("local_text").isNotNull()
    )
    reason = (
        F.when(kind("item") != "object", "item_not_object")
        .when(~datetime_ok, "bad_datetime")
        .when(F.col("measurement_value").isNull(), "bad_value")
        .when(~coords_ok, "bad_coordinates")
        .when(F.col("sensor_id").isNull(), "bad_sensorsId")
        .when(F.col("location_id").isNull(), "bad_locationsId")
    )
    stage = stage.withColumns(
        {
            "reason": reason,
            "has_coordinates": F.coalesce(coords_object, F.lit(False)),
        }
    ).withColumn("accepted", F.col("reason").isNull())
    fields = [c for c in kinds if c != "item"]
    return stage.drop(*fields, *[f"{c}_kind" for c in kinds], *[f"{c}_schema" for c in kinds])


def ok_items(responses: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Coerced items of the status-200 responses (a stored copy's items repeat;
    see :func:`once_per_item`)."""
    return coerce_items(response_items(_ok_responses(responses), keep))


def checked_items(responses: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Every item of every status-200 response, checked once, plus one row per unusable body.

    Columns: ``keep`` (default response_id), item_pos (null on a body-level
    row), the coerced fields (utc_text, local_text, measurement_value,
    sensor_id, location_id, latitude, longitude, has_coordinates) and
    ``reason``: null for an accepted item, else the body-level reason
    (``body_not_json``, ``results_not_array``) or the item's first failing
    check. A body without ``results`` or with an empty array gives no row.
    Accepted and rejected records are both filters of this table, so a job
    that needs both can keep it and parse each body once.
    """
    keep = keep or ["response_id"]
    ok = with_parsed_body(_ok_responses(responses))
    body_reason = (
        F.when(F.col("doc").isNull(), "body_not_json")
        .when(F.col("doc_kind") != "object", "results_not_array")
        .when(F.col("results").isNotNull() & (F.col("results_kind") != "array"), "results_not_array")
    )
    rows = ok.select(
        *keep,
        body_reason.alias("body_reason"),
        F.posexplode_outer("results_items").alias("item_pos", "item"),
    )
    checked = coerce_items(rows.withColumn("item_pos", F.col("item_pos").cast("int")))
    reason = F.coalesce(F.col("body_reason"), F.when(F.col("item_pos").isNotNull(), F.col("reason")))
    flagged = checked.withColumn("reason", reason)
    outcome = F.col("reason").isNotNull() | F.col("item_pos").isNotNull()
    return keep_where(flagged, outcome).drop("item", "body_reason", "accepted")


def accepted_of_checked(checked: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Accepted items of :func:`checked_items`, flattened to the Bronze record."""
    return once_per_item(flat_records(checked, keep or ["response_id"]))


def flat_records(checked: DataFrame, keep: list[str]) -> DataFrame:
    """As :func:`accepted_of_checked`, for responses that are known to be stored once."""
    return keep_where(checked, F.col("reason").isNull()).select(
        *keep,
        "item_pos",
        "location_id",
        "sensor_id",
        "measurement_value",
        F.col("utc_text").alias("utc_timestamp"),
        "latitude",
        "longitude",
    )


def rejects_of_checked(checked: DataFrame) -> DataFrame:
    """Rejected items and unusable bodies of :func:`checked_items`, with their reasons."""
    rejects = keep_where(checked, F.col("reason").isNotNull()).select("response_id", "item_pos", "reason")
    return once_per_item(rejects, ["response_id", "item_pos", "reason"])


def accepted_records(responses: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Accepted items flattened to the Bronze record, keyed by (response_id, item_pos).

    ``datetime.utc`` becomes ``utc_timestamp`` (text unchanged); the ids and
    value are the coerced ones; latitude and longitude are null when the item
    has no position.
    """
    keep = keep or ["response_id"]
    items = keep_where(ok_items(responses, keep), F.col("accepted"))
    flat = items.select(
        *keep,
        "item_pos",
        "location_id",
        "sensor_id",
        "measurement_value",
        F.col("utc_text").alias("utc_timestamp"),
        "latitude",
        "longitude",
    )
    return once_per_item(flat)


def rejected_records(responses: DataFrame) -> DataFrame:
    """Every rejected item and unusable body of status-200 responses, with its first reason.

    Body-level rejects have a null ``item_pos``: ``body_not_json`` or
    ``results_not_array`` (also for a body that is not an object). A body
    without ``results`` is simply empty.
    """
    return rejects_of_checked(checked_items(responses))
