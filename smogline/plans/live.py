"""Runs that ask the measurement API and land what it answers as one Bronze batch.

Every answer is saved before it is validated, failures included, so a run can
be checked and repeated without asking again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogline.functions.text import history_page_path, request_path
from smogline.functions.timeparse import lookback_cutoff
from smogline.operators.contract import checked_items, flat_records, with_parsed_body
from smogline.operators.stations import CITY_CENTRE, SEARCH_RADIUS_M, within_radius
from smogline.plans.jobs import RunFailed, batch_label
from smogline.plans.stations import DEFAULT_API_BASE
from smogline.schema import BRONZE_COLUMNS
from smogline.session import configure, pin
from smogline.sources.bronze import batch_exists, write_batch
from smogline.sources.fetch import fetch, save_responses

LOOKBACK_DAYS = 7
#: Items that the API returns for one request at most.
PAGE_ITEMS = 1_000
#: Requests made at once.
PARALLEL_REQUESTS = 8


@dataclass
class LiveResult:
    batch_path: str | None
    stations: DataFrame


def _new_label(spark: SparkSession, bronze_root: str, as_of) -> str:
    configure(spark)
    label = batch_label(spark, as_of)
    if batch_exists(spark, bronze_root, label):
        raise RunFailed(f"batch {label} has been landed before")
    return label


def _near(sites: DataFrame, centre: tuple[float, float], radius_m: float) -> DataFrame:
    return within_radius(sites, centre, radius_m).select("location_id").where("location_id is not null").distinct()


def ingest_live(
    spark: SparkSession,
    sites: DataFrame,
    transport,
    responses_path: str,
    bronze_root: str,
    as_of,
    base: str = DEFAULT_API_BASE,
    centre: tuple[float, float] = CITY_CENTRE,
    radius_m: float = SEARCH_RADIUS_M,
) -> LiveResult:
    """Ask for the latest readings of every station near ``centre`` and land the accepted items.

    Answers are saved at ``responses_path``, a new folder. A station that fails
    lands nothing and doesn't stop the others. ``stations`` has a row per
    station: location_id, status (null without an answer), items (elements of
    the answer's results) and landed (those that were accepted). Raises
    :class:`RunFailed` before asking when the run's batch exists.
    """
    label = _new_label(spark, bronze_root, as_of)
    requests = _near(sites, centre, radius_m).withColumn("url", request_path(base, F.col("location_id"), "latest"))
    answers = save_responses(fetch(requests, transport, PARALLEL_REQUESTS), "latest", responses_path)
    checked = pin(checked_items(answers))
    batch = write_batch(flat_records(checked, ["response_id"]).select(*BRONZE_COLUMNS), bronze_root, label)
    counts = checked.groupBy("response_id").agg(
        F.count("item_pos").alias("items"),
        F.count_if(F.col("item_pos").isNotNull() & F.col("reason").isNull()).alias("landed"),
    )
    stations = answers.join(counts, "response_id", "left").select(
        "location_id", "status", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("items", "landed"))
    )
    return LiveResult(batch, stations)


def ingest_history(
    spark: SparkSession,
    sites: DataFrame,
    transport,
    responses_path: str,
    bronze_root: str,
    as_of,
    days: int = LOOKBACK_DAYS,
    page_items: int = PAGE_ITEMS,
    base: str = DEFAULT_API_BASE,
    centre: tuple[float, float] = CITY_CENTRE,
    radius_m: float = SEARCH_RADIUS_M,
) -> str | None:
    """Land all readings of the last ``days`` days of every station near ``centre``; return the batch's folder.

    Readings come in pages of ``page_items``. Stations whose pages were all
    full are asked for twice as many pages next time, in parallel, so a busy
    station takes few waves of requests. Each wave is saved in a folder
    under ``responses_path``. Raises :class:`RunFailed`, landing nothing,
    when a page can't be had, since the history would have a gap, and when the run's batch exists.
    """
    label = _new_label(spark, bronze_root, as_of)
    date_from = lookback_cutoff(as_of, days)
    unfinished, first, waves = _near(sites, centre, radius_m), 1, []
    while True:
        pages = F.explode(F.sequence(F.lit(first), F.lit(2 * first - 1))).alias("page")
        url = history_page_path(base, F.col("location_id"), date_from, F.col("page"), page_items)
        requests = unfinished.select("location_id", pages).withColumn("url", url)
        waves.append(f"{responses_path}/pages-from-{first}")
        answers = save_responses(fetch(requests, transport, PARALLEL_REQUESTS), "measurements", waves[-1])
        failed = answers.where(~F.col("status").eqNullSafe(F.lit(200))).count()
        if failed:
            raise RunFailed(f"{failed} pages of readings could not be had")
        sizes = with_parsed_body(answers).select("location_id", F.coalesce(F.size("results_items"), F.lit(0)).alias("n"))
        unfinished = sizes.groupBy("location_id").agg(F.min("n").alias("n")).where(F.col("n") >= page_items)
        unfinished = pin(unfinished.select("location_id"))
        if unfinished.isEmpty():
            break
        first *= 2
    checked = checked_items(spark.read.parquet(*waves))
    return write_batch(flat_records(checked, ["response_id"]).select(*BRONZE_COLUMNS), bronze_root, label)
