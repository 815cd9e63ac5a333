"""Map points summarised per tile and zoom level, in the usual square tiles of web maps."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogline.operators.series import finite

#: The latitude at which the map's square ends.
MAX_LATITUDE = 85.05112878
DEEPEST_ZOOM = 14


def tile_summaries(points: DataFrame, deepest: int = DEEPEST_ZOOM) -> DataFrame:
    """Number of points and mean value per tile, for zoom levels 0 to ``deepest``.

    Takes latitude, longitude and measurement_value. Points are reduced to the deepest level's tiles first. A tile of any
    other level is the sum of the deepest tiles in it, so points are read and placed once. Missing and
    non-finite values count as points but not for the mean, which is null without any other. Points
    outside the map are left out.
    """
    latitude, longitude = F.radians("latitude"), F.col("longitude")
    side = 1 << deepest
    across = (longitude + 180) / 360
    down = (1 - F.log(F.tan(latitude) + 1 / F.cos(latitude)) / math.pi) / 2
    placed = points.where((F.abs("latitude") <= MAX_LATITUDE) & (F.abs("longitude") <= 180)).select(
        *(F.greatest(F.lit(0), F.least(F.lit(side - 1), F.floor(c * side).cast("int"))).alias(n) for n, c in (("x", across), ("y", down))),
        F.when(finite(F.col("measurement_value")), F.col("measurement_value")).alias("value"),
    )
    tiles = placed.groupBy("x", "y").agg(F.count(F.lit(1)).alias("points"), F.count("value").alias("values"), F.sum("value").alias("total"))
    levels = tiles.withColumn("zoom", F.explode(F.sequence(F.lit(0), F.lit(deepest))))
    coarser = [F.expr(f"shiftright({c}, {deepest} - zoom)").alias(c) for c in ("x", "y")]
    return levels.groupBy("zoom", *coarser).agg(
        F.sum("points").alias("points"), F.try_divide(F.sum("total"), F.sum("values")).alias("mean_value")
    )
