"""Jobs that land and rebuild layers: ingest to Bronze, Bronze to Silver, and the dashboard.

Each job takes the locations it writes as arguments. The query functions
below them run a job over the input tables under ``data_dir`` and write to
a fresh folder under the session's shared checkpoint folder.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogline.functions.text import BATCH_LABEL_FORMAT
from smogline.functions.timeparse import instant_literal
from smogline.operators import serving
from smogline.operators.contract import accepted_records
from smogline.operators.landing import (
    bronze_records,
    corrupt_of_landed,
    landed_rows,
    rejects_of_landed,
    silver_of_landed,
    silver_rows,
    with_instant,
)
from smogline.operators.merge import first_per_key
from smogline.operators.stations import CITY_CENTRE, SEARCH_RADIUS_M, STATIONS_PER_RUN, lowest_ids, within_radius
from smogline.plans._inputs import table
from smogline.schema import BRONZE_COLUMNS, GOLD_COLUMNS, SILVER_COLUMNS
from smogline.session import configure, scratch_path
from smogline.sources.bronze import read_landing, write_batch
from smogline.sources.silver import read_silver, register_staging_table, write_silver

DEFAULT_AS_OF = "2024-04-01T00:00:00Z"
DEFAULT_BATCH_LABEL = "20240401_000000"


class RunFailed(RuntimeError):
    """A run stopped before writing anything."""


def batch_label(spark: SparkSession, as_of) -> str:
    """The ``yyyyMMdd_HHmmss`` label of a run at ``as_of`` (UTC)."""
    configure(spark)
    return spark.range(1).select(F.date_format(instant_literal(as_of), BATCH_LABEL_FORMAT)).first()[0]


def read_batch(spark: SparkSession, batch_path: str) -> DataFrame:
    """A landed batch read back as flat records (absent coordinates as nulls)."""
    return bronze_records(read_landing(spark, batch_path, by_line=True)).select(*BRONZE_COLUMNS)


# ---------------------------------------------------------------- ingest


@dataclass
class IngestResult:
    stations: list[int]
    batch_path: str | None
    records: DataFrame


def select_responses(
    sites: DataFrame,
    responses: DataFrame,
    as_of,
    centre: tuple[float, float] = CITY_CENTRE,
    radius_m: float = SEARCH_RADIUS_M,
    limit: int = STATIONS_PER_RUN,
) -> DataFrame:
    """The saved 'latest' response each chosen station would get at ``as_of``.

    Stations: within ``radius_m`` of ``centre`` with a 'latest' response
    requested at or before ``as_of``; the ``limit`` lowest ids. Each gets
    its newest such response (ties: greatest response_id).
    """
    # Stored copies of a response are identical, so whichever copy is picked is the same.
    latest = responses.where(
        (F.col("endpoint") == "latest") & (F.col("requested_at") <= instant_literal(as_of))
    )
    near = within_radius(sites, centre, radius_m)
    candidates = near.join(latest.select("location_id"), "location_id", "left_semi")
    chosen = lowest_ids(candidates, limit)
    picked = latest.join(F.broadcast(chosen.select("location_id")), "location_id", "left_semi")
    order = [-F.unix_micros("requested_at"), -F.col("response_id")]
    return first_per_key(picked, ["location_id"], order)


def ingest(
    spark: SparkSession,
    sites: DataFrame,
    responses: DataFrame,
    bronze_root: str,
    as_of=DEFAULT_AS_OF,
    centre: tuple[float, float] = CITY_CENTRE,
    radius_m: float = SEARCH_RADIUS_M,
    limit: int = STATIONS_PER_RUN,
) -> IngestResult:
    """Validate the chosen stations' latest responses and land the accepted items as one batch.

    Fails (raising :class:`RunFailed`, writing nothing) when a chosen
    response is not a success, and when the run's batch label exists.
    Writes nothing when no item is accepted.
    """
    configure(spark)
    chosen = select_responses(sites, responses, as_of, centre, radius_m, limit).persist()
    try:
        # at most ``limit`` rows reach the driver
        outcomes = chosen.select("location_id", "status").collect()
        failed = [r["location_id"] for r in outcomes if r["status"] != 200]
        if failed:
            raise RunFailed(f"stations {sorted(failed)} did not answer with success")
        records = accepted_records(chosen).select(*BRONZE_COLUMNS)
        path = write_batch(records, bronze_root, batch_label(spark, as_of))
    finally:
        chosen.unpersist()
    landed = read_batch(spark, path) if path else spark.createDataFrame([], records.schema)
    return IngestResult(sorted(r["location_id"] for r in outcomes), path, landed)


def ingest_job(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Land the accepted items of the chosen stations' latest responses; the records landed.

    A failed run yields no rows.
    """
    sites = table(spark, data_dir, "sites")
    responses = table(spark, data_dir, "api_responses")
    try:
        return ingest(spark, sites, responses, scratch_path(spark, "bronze"), as_of).records
    except RunFailed:
        return accepted_records(responses.limit(0)).select(*BRONZE_COLUMNS)


def bronze_write(spark: SparkSession, data_dir: str, label: str = DEFAULT_BATCH_LABEL) -> DataFrame:
    """Land every accepted item of the successful responses as batch ``label``; read it back."""
    records = accepted_records(table(spark, data_dir, "api_responses")).select(*BRONZE_COLUMNS)
    path = write_batch(records, scratch_path(spark, "bronze"), label)
    return read_batch(spark, path) if path else records.limit(0)


# ---------------------------------------------------------------- silver


@dataclass
class SilverResult:
    written: bool
    silver_path: str
    quarantine_path: str | None
    rejects_path: str | None


def rebuild_silver(
    spark: SparkSession,
    landing: DataFrame,
    silver_path: str,
    quarantine_path: str | None = None,
    rejects_path: str | None = None,
    written: DataFrame | None = None,
) -> SilverResult:
    """Rebuild Silver from every landed file (landing rows: file_name, landed_at, content).

    ``written`` holds the records of further files, already read by
    :func:`~smogline.sources.bronze.read_written`.

    Corrupt files go to ``quarantine_path`` by name and records whose
    timestamp does not parse to ``rejects_path`` (both new folders); neither
    fails the run.
    Silver is replaced as a whole, and left as it was when no record
    reaches it.
    """
    configure(spark)
    landed = landed_rows(landing)
    if written is not None:
        landed = landed.unionByName(with_instant(written))
    landed.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if quarantine_path:
            corrupt_of_landed(landed).write.mode("errorifexists").parquet(quarantine_path)
        if rejects_path:
            rejects_of_landed(landed).write.mode("errorifexists").parquet(rejects_path)
        replaced = write_silver(silver_of_landed(landed), silver_path)
    finally:
        landed.unpersist()
    return SilverResult(replaced, silver_path, quarantine_path, rejects_path)


def _rebuild_from_tables(spark: SparkSession, data_dir: str) -> SilverResult:
    landing = table(spark, data_dir, "landing_files")
    root = scratch_path(spark, "silver-run")
    return rebuild_silver(spark, landing, f"{root}/silver", f"{root}/quarantine", f"{root}/rejects")


def silver_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild Silver from the landed files; Silver read back with its date as text."""
    result = _rebuild_from_tables(spark, data_dir)
    if not result.written:
        return silver_rows(table(spark, data_dir, "landing_files").limit(0)).select(*SILVER_COLUMNS)
    return read_silver(spark, result.silver_path).select(*SILVER_COLUMNS)


def silver_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write Silver partitioned by date, replacing the target; read back with the date as a DATE."""
    result = _rebuild_from_tables(spark, data_dir)
    rows = read_silver(spark, result.silver_path) if result.written else silver_rows(
        table(spark, data_dir, "landing_files").limit(0)
    )
    return rows.select(*SILVER_COLUMNS[:-1], F.to_date("ingest_date").alias("ingest_date"))


def staging_scan(spark: SparkSession, data_dir: str, name: str = "silver_staging") -> DataFrame:
    """Silver exposed as a table over its folder, all date partitions visible."""
    result = _rebuild_from_tables(spark, data_dir)
    if not result.written:
        return silver_rows(table(spark, data_dir, "landing_files").limit(0)).select(
            *SILVER_COLUMNS[:-1], F.to_date("ingest_date").alias("ingest_date")
        )
    table_name = f"{name}_{uuid.uuid4().hex[:12]}"
    staged = register_staging_table(spark, table_name, result.silver_path)
    return staged.select(*SILVER_COLUMNS)


# ---------------------------------------------------------------- dashboard


@dataclass
class DashboardResult:
    figures: DataFrame
    map_points_path: str
    series_path: str
    newest_rows_path: str


def build_dashboard(spark: SparkSession, gold: DataFrame, out_dir: str, newest: int = 100) -> DashboardResult:
    """The dashboard's datasets from one read of Gold.

    Gold is read once and kept (memory, spilling to disk) while the
    headline figures, map points, per-sensor series and newest rows are
    produced; the side outputs are written as Parquet under ``out_dir``, a
    new folder for each run.
    """
    configure(spark)
    kept = gold.select(*GOLD_COLUMNS).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        figures = serving.headline_figures(kept).collect()  # one row
        serving.map_points(kept).write.mode("errorifexists").parquet(f"{out_dir}/map_points")
        serving.sensor_series(kept).write.mode("errorifexists").parquet(f"{out_dir}/sensor_series")
        serving.newest_rows(kept, newest).write.mode("errorifexists").parquet(f"{out_dir}/newest_rows")
    finally:
        kept.unpersist()
    schema = "total_measurements bigint, unique_sensors bigint, mean_measurement double, mean_label string"
    return DashboardResult(
        spark.createDataFrame(figures, schema),
        f"{out_dir}/map_points",
        f"{out_dir}/sensor_series",
        f"{out_dir}/newest_rows",
    )


def dashboard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard's headline figures over all of Gold (side outputs written alongside)."""
    gold = table(spark, data_dir, "gold_readings")
    return build_dashboard(spark, gold, scratch_path(spark, "dashboard")).figures
