"""Station selection: by distance from a point, lowest ids, and their readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from smogline.functions.geo import haversine_m
from smogline.operators.sizing import broadcast_if_small

#: The city centre the pipeline monitors (latitude, longitude in degrees) and its search radius.
CITY_CENTRE = (-22.9068, -43.1729)
SEARCH_RADIUS_M = 25_000.0
STATIONS_PER_RUN = 5


def within_radius(
    sites: DataFrame, centre: tuple[float, float] = CITY_CENTRE, radius_m: float = SEARCH_RADIUS_M
) -> DataFrame:
    """Stations with both coordinates whose haversine distance to ``centre`` is at most ``radius_m``.

    Returns location_id, latitude, longitude and distance_m. A station
    without a position is never selected.
    """
    lat0, lon0 = centre
    located = sites.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    measured = located.select(
        "location_id",
        "latitude",
        "longitude",
        haversine_m(F.col("latitude"), F.col("longitude"), lat0, lon0).alias("distance_m"),
    )
    return measured.where(F.col("distance_m") <= F.lit(radius_m))


def lowest_ids(stations: DataFrame, n: int = STATIONS_PER_RUN) -> DataFrame:
    """The ``n`` stations with the smallest location_id, with ``pos`` 1..n.

    A top-n (TakeOrderedAndProject): no full sort; the numbering runs over at
    most ``n`` rows.
    """
    top = stations.select("location_id").orderBy("location_id").limit(n)
    return top.withColumn("pos", F.row_number().over(Window.orderBy("location_id")).cast("int"))


def readings_of(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Readings whose location_id is among ``stations`` (a semi join: no reading repeats)."""
    ids = broadcast_if_small(stations.select("location_id"))
    return readings.join(ids, "location_id", "left_semi").select(*readings.columns)
